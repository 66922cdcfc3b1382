"""Encoding, functions as saved stages, and loading CSV files."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskfeat.models.stages import FunctionStage, OneHot
from riskfeat.plans.applicants import sanitize_column_names
from riskfeat.plans.preprocessing import drop_columns, nulls_as_level, saved_custom_preprocessing
from riskfeat.session import new_work_dir
from riskfeat.sources.csv_tables import MISSING_TOKENS, load_csv_tables, read_csv_table
from riskfeat.sources.dictionary import column_dictionary


def test_null_is_a_level_of_its_own_after_reload(spark):
    train = spark.createDataFrame([("x", "p"), (None, "q"), ("y y", "q")], "a string, b string")
    path = new_work_dir(spark, "test-levels")
    PipelineModel([OneHot(inputCols=["a", "b"], nullLevel=True, safeNames=False).fit(train)]).write().save(path)
    rows = spark.createDataFrame([(None, "p"), ("y y", None), ("unseen", "q")], "a string, b string")
    encoded = PipelineModel.load(path).transform(rows)
    assert encoded.columns == ["a_x", "a_y y", "a_nan", "b_p", "b_q"]
    assert [tuple(map(int, r)) for r in encoded.collect()] == [(0, 0, 1, 1, 0), (0, 1, 0, 0, 0), (0, 0, 0, 0, 1)]


def test_functions_are_saved_with_their_arguments(spark):
    rows = spark.createDataFrame([(1, None, "x"), (2, "b", None)], "id long, a string, b string")
    path = new_work_dir(spark, "test-functions")
    stages = [FunctionStage.of(drop_columns, columns=["b"]), FunctionStage.of(nulls_as_level, level="none")]
    PipelineModel(stages).write().save(path)
    assert [tuple(r) for r in PipelineModel.load(path).transform(rows).collect()] == [(1, "none"), (2, "b")]
    with pytest.raises(ValueError, match="can't be imported"):
        FunctionStage.of(lambda df: df)


def test_custom_preprocessing_of_unlabelled_applicants(spark, sf001):
    rows = saved_custom_preprocessing(spark, sf001).toPandas()
    n = spark.read.parquet(f"{sf001}/application_test.parquet").count()
    assert rows["SK_ID_CURR"].nunique() == n and len(rows) == n * rows["feature"].nunique()
    assert rows["value"].notna().all()
    wide = rows.pivot(index="SK_ID_CURR", columns="feature", values="value")
    # too many applicants lack a first score or an occupation, few lack a companion
    assert not [c for c in wide if c.startswith(("EXT_SOURCE_1", "OCCUPATION_TYPE"))]
    assert "NAME_TYPE_SUITE_nan" in wide
    assert (wide[[c for c in wide if c.startswith("CODE_GENDER_")]].sum(axis=1) <= 1).all()


def test_names_of_all_columns_are_made_safe(spark, sf001):
    names = {r["original"]: r["sanitized"] for r in sanitize_column_names(spark, sf001).collect()}
    assert {"SK_ID_CURR", "TARGET", "AMT_CREDIT", "OCCUPATION_TYPE_nan"} <= names.keys()
    assert "OCCUPATION_TYPE" not in names
    assert names["NAME_CONTRACT_TYPE_Cash loans"] == "NAME_CONTRACT_TYPE_Cash_loans"


TEXTS = ["plain", " outer ", 'a "quoted", b', "two\nlines", "return\r\nfeed", "tab\there", "na", "null ", "é", "\\", '"']


def test_csv_round_trip(spark, tmp_path):
    rows = [(i, i / 7, t) for i, t in enumerate(TEXTS)] + [(100 + i, None, t) for i, t in enumerate(MISSING_TOKENS)] + [(None, 0.5, "")]
    table = spark.createDataFrame(rows, "n long, `x y` double, t string")
    quote = lambda v: '"' + str("NA" if v is None else v).replace('"', '""') + '"'
    text = "\n".join(["n,x y,t", *(",".join(map(quote, r)) for r in rows)]) + "\n"
    (tmp_path / "made_up.csv").write_bytes(text.encode("ISO-8859-1"))
    report = load_csv_tables(spark, str(tmp_path), str(tmp_path / "loaded"), {"made_up": table.schema}, {"made_up": "ISO-8859-1"})
    found = spark.read.parquet(str(tmp_path / "loaded" / "made_up.parquet"))
    expected = [(n, x, None if t in ("", *MISSING_TOKENS) else t) for n, x, t in rows]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert found.dtypes == table.dtypes
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected, key=key)
    totals = {r["column"]: (r["rows"], r["nulls"], r["total"]) for r in report.collect()}
    assert totals["t"] == (29, 18, float(sum(map(len, TEXTS))))
    assert totals["x y"][:2] == (29, 17)


def test_csv_values_must_fit_their_types(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("n\n1\nmany\n")
    schema = spark.range(1).withColumnRenamed("id", "n").schema
    with pytest.raises(Exception, match="many"):
        read_csv_table(spark, str(tmp_path / "bad.csv"), schema).collect()


def test_dictionary_from_its_own_encoding(spark, tmp_path):
    text = 'ENTRY_ID,Table,Row,Description,Special\n1,a.csv,X,old,NA\n2,a.csv,X,"Größe,\n zwei Zeilen ",NA\n3,b.csv,Y,été,hashed\n'
    (tmp_path / "column_descriptions.csv").write_bytes(text.encode("ISO-8859-1"))
    schema = spark.createDataFrame([], "ENTRY_ID long, Table string, Row string, Description string, Special string").schema
    load_csv_tables(spark, str(tmp_path), str(tmp_path), {"column_descriptions": schema}, {"column_descriptions": "ISO-8859-1"})
    found = column_dictionary(spark, str(tmp_path)).orderBy("Table").collect()
    assert [tuple(r) for r in found] == [("a.csv", "X", "Größe,\n zwei Zeilen ", None), ("b.csv", "Y", "été", "hashed")]
