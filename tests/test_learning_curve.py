"""The learning curve over folds that are fitted side by side."""

from __future__ import annotations

from threading import Barrier

from riskfeat.plans import modelling


def test_folds_of_one_size_are_fitted_side_by_side(spark, tmp_path, monkeypatch):
    # applicants made up for the test: the amount tells the label
    rows = [(i, i % 2, float(i % 2 + i % 5), "ab"[i % 3 == 0]) for i in range(240)]
    spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, AMOUNT double, KIND string").write.parquet(str(tmp_path / "application_train.parquet"))
    all_started, fit = Barrier(2), modelling.fit_pipeline

    def fit_together(*args):
        all_started.wait(60)
        return fit(*args)

    monkeypatch.setattr(modelling, "fit_pipeline", fit_together)
    (found,) = modelling.learning_curve(spark, str(tmp_path), sizes=(1.0,), folds=2).collect()
    assert found["train_size"] == 120
    assert 0.5 < found["val_auc_mean"] <= 1 and 0.5 < found["train_auc_mean"] <= 1
    assert found["fit_seconds_mean"] > 0
