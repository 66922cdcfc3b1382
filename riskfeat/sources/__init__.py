"""Readers for the lender's tables and writers for the files the jobs produce."""

from riskfeat.sources.tables import (
    APPLICATION_TABLES,
    HISTORY_TABLES,
    INPUT_TABLES,
    nan_to_null,
    read_table,
)
