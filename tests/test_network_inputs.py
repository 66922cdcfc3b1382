"""How the rows of a network are dealt to tasks."""

from __future__ import annotations

from riskfeat.plans import modelling


def test_rows_stored_together_are_dealt_to_all_cores(spark, monkeypatch):
    rows = [(i, i % 2, "dev" if i % 4 == 0 else "train", float(i)) for i in range(2000)]
    stored = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, split string, x double").coalesce(1)
    monkeypatch.setattr(modelling, "matrix_inputs", lambda *_: (stored, ["x"]))
    monkeypatch.setattr(modelling, "NETWORK_ROWS_PER_TASK", 100)
    ready, n_features = modelling.network_inputs(spark, "")
    in_tasks = ready.rdd.glom().map(len).collect()
    assert n_features == 1 and sum(in_tasks) == 2000
    assert len(in_tasks) >= max(20, spark.sparkContext.defaultParallelism) and max(in_tasks) < 200


def test_matrix_stored_together_is_dealt_to_all_cores(spark, monkeypatch):
    rows = [(i, i % 2, "dev" if i % 4 == 0 else "train", float(i)) for i in range(2000)]
    stored = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, split string, x double").coalesce(1)
    monkeypatch.setattr(modelling, "applicant_feature_matrix", lambda *_, **__: stored)
    monkeypatch.setattr(modelling, "NETWORK_ROWS_PER_TASK", 100)
    filled, features = modelling.matrix_inputs(spark, "")
    in_tasks = filled.rdd.glom().map(len).collect()
    assert features == ["x"] and sum(in_tasks) == 2000
    assert len(in_tasks) >= 20 and max(in_tasks) < 200
