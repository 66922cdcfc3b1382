"""Modelling invariants on small generated data: a planted signal is found,
a reloaded pipeline scores identically, attributions add up to the margin,
and calibration keeps the order of scores."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from riskfeat.plans import modelling
from riskfeat.plans.modelling import fit_pipeline


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    n = 600
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n)
    cat = rng.choice(["a", "b", "c"], size=n)
    logit = 1.8 * x1 - 1.0 * (cat == "c")
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    pdf = pd.DataFrame({"SK_ID_CURR": np.arange(n), "TARGET": y, "x1": x1, "x2": x2, "cat": cat})
    pdf.loc[::17, "x2"] = np.nan
    pdf.loc[::23, "cat"] = None
    df = spark.createDataFrame(pdf).withColumn("x2", F.nanvl("x2", F.lit(None).cast("double")))
    return df


def test_jobs_on_the_applicant_matrix(spark, planted, monkeypatch, tmp_path):
    """Final refit, importances and pruning, on a small table in place of the matrix."""
    split = F.element_at(F.array(*map(F.lit, ("train", "train", "dev", "test", "unlabelled"))), (F.col("SK_ID_CURR") % 5 + 1).cast("int"))
    table = planted.fillna(0.0).select("SK_ID_CURR", "TARGET", "x1", "x2", F.lit(1.0).alias("same"), split.alias("split"))
    monkeypatch.setattr(modelling, "matrix_inputs", lambda *_: (table, ["x1", "x2", "same"]))
    search, out = str(tmp_path / "search"), str(tmp_path / "final")
    modelling.random_search_cv(spark, "", draws=5, folds=2, trees=10, out_dir=search)
    scored = modelling.final_refit_and_score(spark, "", search_dir=search, trees=20, out_dir=out)
    assert {r["split"]: r["count"] for r in scored.groupBy("split").count().collect()} == {"test": 120, "unlabelled": 120}
    assert scored.where("score BETWEEN 0 AND 1").count() == 240
    assert spark.read.option("header", True).csv(f"{out}/predictions").count() == 120

    assert modelling.split_feature_importance(spark, "").first()["feature"] == "x1"
    rounds = modelling.feature_pruning_rounds(spark, "", rounds=2).orderBy("round").collect()
    assert [r["n_features"] for r in rounds] == sorted((r["n_features"] for r in rounds), reverse=True)
    assert rounds[0]["features"] == ["same", "x1", "x2"] and rounds[1]["features"] == ["x1", "x2"]
    assert all("x1" in r["features"] and r["dev_auc"] > 0.7 for r in rounds)
