"""Hand-worked answers for the operators, on small frames built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskfeat.functions.columns import sanitize_names
from riskfeat.functions.stats import student_t_two_sided_p
from riskfeat.models.stages import MeanImputer, MinMax, ModeImputer, SparseColumnDrop
from riskfeat.operators.rollup import combine_blocks_long, rollup, two_level_rollup, vocabulary
from riskfeat.operators.sampling import assign_split, oversample_positives, split_sizes
from riskfeat.plans.applicants import clean_categories
from riskfeat.plans.features import bureau_status_block
from riskfeat.plans.modelling import _interpolated_quantile
from riskfeat.plans.profiles import _pearson


def test_two_level_rollup_is_a_mean_of_loan_means(spark):
    rows = [(1, 10, 10.0), (1, 10, 20.0), (1, 10, 30.0), (1, 11, 100.0), (2, 20, None)]
    df = spark.createDataFrame(rows, "app long, loan long, x double")
    block = two_level_rollup(df, "app", "loan", ["x"])
    got = {(r["app"], r["feature"]): r["value"] for r in block.long().collect()}
    expected_app1 = {
        "mean": (60, 120, 20, 100),
        "sum": (80, 160, 60, 100),
        "min": (55, 110, 10, 100),
        "max": (65, 130, 30, 100),
    }
    for s1, vals in expected_app1.items():
        for s2, v in zip(("mean", "sum", "min", "max"), vals):
            assert got[(1, f"x_{s1}_{s2}")] == pytest.approx(v)
    for s1 in ("mean", "min", "max"):
        assert got[(2, f"x_{s1}_mean")] is None
        assert got[(2, f"x_{s1}_sum")] == 0
    assert all(got[(2, f"x_sum_{s2}")] == 0 for s2 in ("mean", "sum", "min", "max"))


def test_combined_long_blocks_fill_lacking_keys_with_nulls(spark):
    a = rollup(spark.createDataFrame([(1, 2.0), (1, 4.0), (2, 5.0)], "k long, x double"), "k", ["x"], prefix="a_", stats=("sum",))
    levels = {"s": ["it's", "plain"]}
    b = rollup(spark.createDataFrame([(2, "it's"), (3, "plain"), (3, None)], "k long, s string"), "k", [], levels, prefix="b_")
    got = {(r["k"], r["feature"]): r["value"] for r in combine_blocks_long([a, b]).collect()}
    assert got == {
        (1, "a_x_sum"): 6.0, (2, "a_x_sum"): 5.0, (3, "a_x_sum"): None,
        (1, "b_COUNT_s_it's"): None, (1, "b_COUNT_s_plain"): None,
        (2, "b_COUNT_s_it's"): 1.0, (2, "b_COUNT_s_plain"): 0.0,
        (3, "b_COUNT_s_it's"): 0.0, (3, "b_COUNT_s_plain"): 1.0,
    }


def test_vocabulary_is_sorted_and_complete(spark):
    df = spark.createDataFrame([("b", "x"), ("a", "x"), (None, "y"), ("a", "z")], "p string, q string")
    assert vocabulary(df, ["p", "q"]) == {"p": ["a", "b"], "q": ["x", "y", "z"]}
    assert len(vocabulary(spark.range(5000).selectExpr("CAST(id AS STRING) AS p"), ["p"])["p"]) == 5000


def test_status_history_features(spark):
    rows = [
        (1, -2, "0"), (1, -1, "1"), (1, 0, "C"),
        (2, -4, "1"), (2, -3, "2"),
        (3, -1, "5"),
        (4, -1, "X"), (4, 0, "1"),
        (5, 0, "2"), (5, 0, "C"), (5, 0, "C"),
    ]
    df = spark.createDataFrame(rows, "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string")
    out = {r["SK_ID_BUREAU"]: r for r in bureau_status_block(df).wide().collect()}
    p = "bureau_balance_"
    expect = {1: (3, "C", 0, 0, 0), 2: (2, "2", 3, 1, 0), 3: (1, "5", 1, 1, 1), 4: (2, "1", 0, 0, 0)}
    for loan, (months, latest, age, arrears, default) in expect.items():
        r = out[loan]
        assert r[p + "MONTH_COUNT"] == months
        assert r[p + f"latest_STATUS_{latest}"] == 1
        assert sum(r[p + f"latest_STATUS_{s}"] for s in "012345CX") == 1
        assert r[p + "age_of_latest_bureau_loan_status"] == age
        assert (r[p + "latest_in_arrears"], r[p + "latest_in_default"]) == (arrears, default)
        assert sum(r[p + f"total_STATUS_{s}"] for s in "012345CX") == months
    # two statuses in the latest month: two flags, one row, repeats counted
    assert out[5][p + "latest_STATUS_2"] == 1 and out[5][p + "latest_STATUS_C"] == 1
    assert out[5][p + "total_STATUS_C"] == 2 and out[5][p + "MONTH_COUNT"] == 3


def test_occupation_and_category_rules(spark):
    rows = [
        (1, "Unemployed", "Drivers", "Other_A", "block of flats"),
        (2, "Pensioner", None, None, None),
        (3, "Pensioner", "Drivers", "Family", "terraced house"),
        (4, "Working", None, "Other_B", None),
        (5, "Unseen type", None, "Unaccompanied", "block of flats"),
    ]
    schema = "SK_ID_CURR long, NAME_INCOME_TYPE string, OCCUPATION_TYPE string, NAME_TYPE_SUITE string, HOUSETYPE_MODE string"
    df = spark.createDataFrame(rows, schema).withColumn("WALLSMATERIAL_MODE", F.lit(None).cast("string")).withColumn(
        "EMERGENCYSTATE_MODE", F.lit("No")
    ).withColumn("FONDKAPREMONT_MODE", F.lit(None).cast("string"))
    out = {r["SK_ID_CURR"]: r for r in clean_categories(df).collect()}
    assert [out[i]["OCCUPATION_TYPE"] for i in range(1, 6)] == ["Unemployed", "Pensioner", "Drivers", "Laborers", "Laborers"]
    assert [out[i]["NAME_TYPE_SUITE"] for i in range(1, 6)] == ["Other", "Other", "Family", "Other", "Unaccompanied"]
    assert out[2]["HOUSETYPE_MODE"] == "not block of flats" and out[1]["HOUSETYPE_MODE"] == "block of flats"
    assert out[1]["WALLSMATERIAL_MODE"] == "Unknown"
    assert "FONDKAPREMONT_MODE" not in clean_categories(df).columns


def test_guard_names_unexpected_null_columns(spark):
    from riskfeat.operators.cleaning import NullCategoryError

    df = spark.createDataFrame([(1, None)], "SK_ID_CURR long, CODE_GENDER string")
    with pytest.raises(NullCategoryError, match="CODE_GENDER"):
        clean_categories(df)


def test_fitted_stages(spark):
    df = spark.createDataFrame(
        [(1, 1, "b", 1.0, 10.0, 5.0), (2, 2, "a", None, 20.0, 5.0), (3, None, "b", None, None, 5.0), (4, 5, "a", 2.0, None, 5.0), (5, 7, None, 3.0, None, 5.0)],
        "id long, n long, s string, two_null double, r double, k double",
    )
    drop = SparseColumnDrop(inputCols=["n", "two_null", "r"], threshold=0.2).fit(df)
    # n has 1 null of 5 (kept: exactly 0.2), two_null 2 of 5 (dropped), r 3 of 5 (dropped)
    assert set(drop.transform(df).columns) == {"id", "n", "s", "k"}
    small = spark.createDataFrame([(1,), (2,), (None,)], "n long")
    filled = MeanImputer(inputCols=["n"]).fit(small).transform(small).collect()
    assert [r["n"] for r in filled] == [1.0, 2.0, 1.5]
    cats = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "s string")
    assert [r["s"] for r in ModeImputer(inputCols=["s"]).fit(cats).transform(cats).collect()][-1] == "a"
    train = spark.createDataFrame([(10.0, 5.0), (20.0, 5.0)], "x double, k double")
    model = MinMax(inputCols=["x", "k"]).fit(train)
    new = spark.createDataFrame([(30.0, 5.0), (None, 5.0)], "x double, k double")
    got = model.transform(new).collect()
    assert got[0]["x"] == 2.0 and got[0]["k"] == 0.0 and got[1]["x"] is None


def test_sanitized_names_differ_ignoring_case():
    m = sanitize_names(["a b", "a/b", "A_B"])
    lowered = [v.lower() for v in m.values()]
    assert len(set(lowered)) == 3
    assert all(ch.isalnum() or ch == "_" for v in m.values() for ch in v)
    assert m["A_B"] == "A_B"


def test_importance_cut_off_drops_ties():
    imps = [0, 0, 0, 5, 9]
    cut = _interpolated_quantile(imps, 0.2)
    assert cut == 0
    assert sum(1 for v in imps if v <= cut) == 3


def test_exact_split_sizes(spark):
    assert split_sizes(100) == (60, 20, 20)
    df = spark.range(1, 101).withColumnRenamed("id", "k")
    split = assign_split(df.repartition(7), "k", seed=3)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 60, "dev": 20, "test": 20}
    again = assign_split(df.repartition(2), "k", seed=3)
    assert sorted(split.collect()) == sorted(again.collect())


def test_oversampling_reaches_half(spark):
    rows = [(i, 1 if i < 8 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "k long, y int")
    out = oversample_positives(df, "k", "y", seed=5)
    assert out.count() == 184
    assert out.where("y = 1").count() == 92
    copies = out.where("is_copy")
    assert copies.count() == 84 and copies.where("k >= 8").count() == 0
    again = oversample_positives(df.repartition(3), "k", "y", seed=5).where("is_copy")
    assert sorted(r["k"] for r in copies.collect()) == sorted(r["k"] for r in again.collect())


def test_correlation_test_known_answer(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, 4.0)], "x double, y double")
    n, r = _pearson("x", "y")
    row = df.agg(n.alias("n"), r.alias("r")).first()
    assert row["r"] == pytest.approx(0.8)
    t = 0.8 * math.sqrt(2 / (1 - 0.64))
    assert student_t_two_sided_p(t, 2) == pytest.approx(0.2)
    # closed forms for 1 and 2 degrees of freedom, the normal distribution for very many
    for t in (0.0, 1e-9, 0.3, -2.5, 40.0, 1e6):
        assert student_t_two_sided_p(t, 1) == pytest.approx(1 - 2 * math.atan(abs(t)) / math.pi, rel=1e-9, abs=1e-15)
        assert student_t_two_sided_p(t, 2) == pytest.approx(2 / (2 + t * t + abs(t) * math.sqrt(2 + t * t)), rel=1e-9)
    for t in (0.5, 3.0, 12.0):
        assert student_t_two_sided_p(t, 1e12) == pytest.approx(math.erfc(t / math.sqrt(2)), rel=1e-6)


def test_constant_column_scales_to_zero(spark):
    from riskfeat.operators.impute import min_max_expr

    rows = spark.createDataFrame([(5.0,), (9.0,), (None,)], "x double").select(min_max_expr("x", 5.0, 5.0)).collect()
    assert [r.x for r in rows] == [0.0, 0.0, None]


def test_suffix_never_takes_another_name():
    from riskfeat.functions.columns import sanitize_names

    assert sanitize_names(["a b", "a/b", "a_b_2"]) == {"a b": "a_b", "a/b": "a_b_3", "a_b_2": "a_b_2"}


def test_columns_without_values_are_summarised(spark, tmp_path):
    from riskfeat.plans.profiles import approx_quantiles, numeric_summary

    rows = spark.createDataFrame([(1, 2.0, None), (2, 4.0, None)], "SK_ID_CURR long, AMT double, EMPTY double")
    for name in ("application_train", "installments_payments"):
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    assert {r["column"]: r["count"] for r in numeric_summary(spark, str(tmp_path)).collect()} == {"AMT": 2, "EMPTY": 0}
    assert {r["column"]: r["n"] for r in approx_quantiles(spark, str(tmp_path)).collect()} == {"AMT": 2, "EMPTY": 0}


def test_approximate_cardinality(spark, sf001):
    from riskfeat.plans.profiles import approx_column_cardinality
    from riskfeat.sources.tables import read_table

    got = {(r["table"], r["column"]): r["approx_distinct"] for r in approx_column_cardinality(spark, sf001).collect()}
    for name in ("bureau_balance", "installments_payments", "pos_cash_balance", "credit_card_balance"):
        df = read_table(spark, sf001, name, nan_as_null=False)
        exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first().asDict()
        for c, n in exact.items():
            assert abs(got.pop((name, c)) - n) <= (0.05 * n if n > 100 else 0)
    assert not got
