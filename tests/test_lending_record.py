"""Lending-record jobs equal their reference SQL and keep to known answers."""

from __future__ import annotations

import pytest

from riskfeat.plans import lending_record
from tests.conftest import assert_frames_match, duck

JOBS = [
    (lending_record.bureau_credit_type_rates, lending_record.BUREAU_CREDIT_TYPE_RATES_SQL, ["CREDIT_TYPE"]),
    (lending_record.previous_status_features, lending_record.PREVIOUS_STATUS_FEATURES_SQL, ["SK_ID_CURR", "window_days"]),
]


@pytest.mark.parametrize(("job", "sql", "keys"), JOBS)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reference_sql(spark, data_root, job, sql, keys, tables):
    data_dir = f"{data_root}/{tables}"
    assert_frames_match(job(spark, data_dir).toPandas(), duck(data_dir).execute(sql).df(), keys)


def test_known_answers(spark, tmp_path):
    spark.createDataFrame([(1, 1), (2, 0), (3, 1)], "SK_ID_CURR long, TARGET int").write.parquet(f"{tmp_path}/application_train.parquet")
    loans = [(1, "Car loan"), (1, "Car loan"), (2, "Car loan"), (2, "Mortgage"), (9, "Microloan")]
    spark.createDataFrame(loans, "SK_ID_CURR long, CREDIT_TYPE string").write.parquet(f"{tmp_path}/bureau.parquet")
    got = {tuple(r) for r in lending_record.bureau_credit_type_rates(spark, str(tmp_path)).collect()}
    assert got == {("Car loan", 2, 1, 0.5), ("Mortgage", 1, 0, 0.0)}
    earlier = [(5, -90, "Approved"), (5, -91, "Refused"), (5, -2000, "Canceled"), (5, -3, "Unused offer")]
    spark.createDataFrame(earlier, "SK_ID_CURR long, DAYS_DECISION long, NAME_CONTRACT_STATUS string").write.parquet(f"{tmp_path}/previous_application.parquet")
    got = {tuple(r)[1:6] for r in lending_record.previous_status_features(spark, str(tmp_path)).collect()}
    assert got == {(90, 2, 1, 0, 0), (365, 3, 1, 1, 0), (1095, 3, 1, 1, 0)}
