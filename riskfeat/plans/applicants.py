"""Applicant-table jobs: imputation, scaling, encoding, indicators, the
rule-based category cleaning and the null-category guard.

Fitted statistics are learned on the labelled applicants (one aggregation
each) and applied to the unlabelled ones as plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeat.functions.columns import numeric_columns, sanitize_names, string_columns
from riskfeat.operators.cleaning import (
    NullCategoryError,
    guard_null_categories,
    null_counts,
    one_versus_rest,
    remap_with_null,
)
from riskfeat.operators.encoding import complete_one_hot_rows, null_indicator_columns, one_hot_block, one_hot_rows
from riskfeat.operators.impute import fit_means, fit_modes, fit_ranges, min_max_expr
from riskfeat.operators.rollup import FeatureBlock, vocabulary
from riskfeat.sources.tables import read_table

KEY = "SK_ID_CURR"
LABEL = "TARGET"

# Categorical columns the cleaning rules expect to hold nulls.
KNOWN_NULLABLE = (
    "NAME_TYPE_SUITE",
    "OCCUPATION_TYPE",
    "FONDKAPREMONT_MODE",
    "HOUSETYPE_MODE",
    "WALLSMATERIAL_MODE",
    "EMERGENCYSTATE_MODE",
)


def _apps(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "application_train"), read_table(spark, data_dir, "application_test")


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test applicants with numeric nulls replaced by training means."""
    train, test = _apps(spark, data_dir)
    cols = numeric_columns(train, exclude=(KEY, LABEL))
    means = fit_means(train, cols)
    kept = [c for c in cols if means[c] is not None]
    return test.select(F.col(KEY), *[F.coalesce(F.col(c).cast("double"), F.lit(means[c])).alias(c) for c in kept])


def mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test applicants with categorical nulls replaced by the training mode."""
    train, test = _apps(spark, data_dir)
    cols = string_columns(train)
    modes = fit_modes(train, cols)
    return test.select(
        F.col(KEY),
        *[F.coalesce(F.col(c), F.lit(modes[c])).alias(c) if modes[c] is not None else F.col(c) for c in cols],
    )


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test applicants' numeric columns scaled to the training range."""
    train, test = _apps(spark, data_dir)
    cols = numeric_columns(train, exclude=(KEY, LABEL))
    ranges = fit_ranges(train, cols)
    return test.select(F.col(KEY), *[min_max_expr(c, *ranges[c]) for c in cols])


def _categories(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The categorical columns of both applicant tables, and their names."""
    train, test = _apps(spark, data_dir)
    cols = string_columns(train)
    return train.select(KEY, *cols).unionByName(test.select(KEY, *cols)), cols


def shared_one_hot(spark: SparkSession, data_dir: str) -> FeatureBlock:
    """One-hot block over the vocabulary of both applicant tables."""
    both, cols = _categories(spark, data_dir)
    return one_hot_block(both, KEY, vocabulary(both, cols))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators of every applicant's categorical values as long rows."""
    both, cols = _categories(spark, data_dir)
    return one_hot_rows(both, KEY, cols)


def null_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """``<col>_is_null`` for every column of the labelled applicants."""
    train = read_table(spark, data_dir, "application_train")
    return train.select(F.col(KEY), *null_indicator_columns(train, exclude=(KEY,)))


def unpivot_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric applicant columns as (SK_ID_CURR, variable, value) rows."""
    train = read_table(spark, data_dir, "application_train")
    cols = numeric_columns(train, exclude=(KEY,))
    return train.select(KEY, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        KEY, cols, "variable", "value"
    )


def sanitize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original and learner-safe name of every column of the encoded applicant
    table: its columns that aren't text, and its one-hot features."""
    train = read_table(spark, data_dir, "application_train")
    texts = set(string_columns(train))
    names = [c for c in train.columns if c not in texts] + shared_one_hot(spark, data_dir).names
    return spark.createDataFrame(sorted(sanitize_names(names).items()), "original string, sanitized string")


def category_rule_columns(df: DataFrame) -> dict[str, object]:
    """The cleaning rules as expressions, keyed by output column."""
    income, occupation = F.col("NAME_INCOME_TYPE"), F.col("OCCUPATION_TYPE")
    occupation_rule = (
        F.when(income == F.lit("Unemployed"), F.lit("Unemployed"))
        .when(occupation.isNotNull(), occupation)
        .when(income == F.lit("Pensioner"), F.lit("Pensioner"))
        .otherwise(F.lit("Laborers"))
    )
    return {
        "NAME_TYPE_SUITE": remap_with_null("NAME_TYPE_SUITE", {"Other_A": "Other", "Other_B": "Other"}, "Other"),
        "OCCUPATION_TYPE": occupation_rule,
        "HOUSETYPE_MODE": one_versus_rest("HOUSETYPE_MODE", "block of flats", "not block of flats"),
        "WALLSMATERIAL_MODE": F.coalesce(F.col("WALLSMATERIAL_MODE"), F.lit("Unknown")),
        "EMERGENCYSTATE_MODE": F.coalesce(F.col("EMERGENCYSTATE_MODE"), F.lit("Unknown")),
    }


def apply_category_rules(df: DataFrame) -> DataFrame:
    """The category rules in one projection, without FONDKAPREMONT_MODE."""
    rules = category_rule_columns(df)
    return df.select(*[rules[c].alias(c) if c in rules else F.col(c) for c in df.columns if c != "FONDKAPREMONT_MODE"])


def clean_categories(df: DataFrame, table: str = "applications") -> DataFrame:
    """Apply the category rules, and fail if an unexpected string column holds a null."""
    guard_null_categories(df, KNOWN_NULLABLE, table)
    return apply_category_rules(df)


def application_category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both applicant tables with categorical nulls resolved by rule."""
    train, test = _apps(spark, data_dir)
    both = train.drop(LABEL).unionByName(test)
    cleaned = clean_categories(both)
    return cleaned.select(KEY, "NAME_TYPE_SUITE", "OCCUPATION_TYPE", "HOUSETYPE_MODE", "WALLSMATERIAL_MODE", "EMERGENCYSTATE_MODE")


def clean_and_encode(applicants: DataFrame) -> DataFrame:
    """All-numeric features of raw applicants as long (SK_ID_CURR, feature,
    value) rows: numeric columns as they are, and an indicator for each level
    that the cleaned categories have.

    Reading the result fails, naming the columns, if a category is still null.
    """
    cleaned = apply_category_rules(applicants)
    numbers = numeric_columns(cleaned, exclude=(KEY, LABEL))
    known = cleaned.select(KEY, *[F.col(c).cast("double").alias(c) for c in numbers]).unpivot(KEY, numbers, "feature", "value")
    encoded = complete_one_hot_rows(cleaned, KEY, string_columns(cleaned))
    return known.unionByName(encoded.withColumn("value", F.col("value").cast("double")))


def applicant_clean_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """``clean_and_encode`` for the applicants of both tables together."""
    train, test = _apps(spark, data_dir)
    return clean_and_encode(train.drop(LABEL).unionByName(test))


def null_category_guard(spark: SparkSession, data_dir: str, fail: bool = True) -> DataFrame:
    """Null counts of categorical columns per table; unknown ones fail."""
    rows = []
    for table, df in zip(("application_train", "application_test"), _apps(spark, data_dir)):
        for c, n in null_counts(df, string_columns(df)).items():
            if n > 0:
                rows.append((table, c, n, c in KNOWN_NULLABLE))
    unknown = [(t, c) for t, c, _, k in rows if not k]
    if fail and unknown:
        raise NullCategoryError(f"unexpected null categories: {unknown}")
    return spark.createDataFrame(rows, "table string, column string, null_count long, known boolean")


def family_fill(matrix: DataFrame, prefixes: tuple[str, ...], key: str = KEY, label: str = LABEL) -> DataFrame:
    """Zero for rolled-up history features, training mean for the rest.

    ``matrix`` is the applicant matrix; the means come from its train split.
    """
    features = [c for c in numeric_columns(matrix, exclude=(key, label))]
    rolled = [c for c in features if c.startswith(prefixes)]
    other = [c for c in features if c not in set(rolled)]
    means = fit_means(matrix.where(F.col("split") == "train"), other)
    exprs = []
    for c in features:
        x = F.col(c).cast("double")
        if c in set(rolled):
            exprs.append(F.coalesce(x, F.lit(0.0)).alias(c))
        else:
            fill = means[c] if means[c] is not None else 0.0
            exprs.append(F.coalesce(x, F.lit(float(fill))).alias(c))
    return matrix.select(F.col(key), F.col(label), F.col("split"), *exprs)


def family_fill_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The applicant matrix with nulls filled by feature family."""
    from riskfeat.plans.features import HISTORY_PREFIXES, applicant_feature_matrix

    return family_fill(applicant_feature_matrix(spark, data_dir), HISTORY_PREFIXES)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

APPLICATION_CATEGORY_RULES_SQL = """
WITH b AS (
  SELECT SK_ID_CURR, NAME_TYPE_SUITE, NAME_INCOME_TYPE, OCCUPATION_TYPE, HOUSETYPE_MODE, WALLSMATERIAL_MODE,
         EMERGENCYSTATE_MODE FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, NAME_TYPE_SUITE, NAME_INCOME_TYPE, OCCUPATION_TYPE, HOUSETYPE_MODE, WALLSMATERIAL_MODE,
         EMERGENCYSTATE_MODE FROM application_test
)
SELECT SK_ID_CURR,
  CASE WHEN NAME_TYPE_SUITE IS NULL OR NAME_TYPE_SUITE IN ('Other_A', 'Other_B') THEN 'Other' ELSE NAME_TYPE_SUITE END
    AS NAME_TYPE_SUITE,
  CASE WHEN NAME_INCOME_TYPE = 'Unemployed' THEN 'Unemployed'
       WHEN OCCUPATION_TYPE IS NOT NULL THEN OCCUPATION_TYPE
       WHEN NAME_INCOME_TYPE = 'Pensioner' THEN 'Pensioner' ELSE 'Laborers' END AS OCCUPATION_TYPE,
  CASE WHEN HOUSETYPE_MODE = 'block of flats' THEN 'block of flats' ELSE 'not block of flats' END AS HOUSETYPE_MODE,
  coalesce(WALLSMATERIAL_MODE, 'Unknown') AS WALLSMATERIAL_MODE,
  coalesce(EMERGENCYSTATE_MODE, 'Unknown') AS EMERGENCYSTATE_MODE
FROM b
"""

# Applicant columns named by the reference SQL below.
APPLICANT_NUMERIC_COLUMNS = (
    "TARGET", "CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "DAYS_BIRTH",
    "DAYS_EMPLOYED", "DAYS_ID_PUBLISH", "OWN_CAR_AGE", "REGION_RATING_CLIENT", "EXT_SOURCE_1", "EXT_SOURCE_2",
    "EXT_SOURCE_3", "APARTMENTS_AVG", "AMT_REQ_CREDIT_BUREAU_YEAR",
)
APPLICANT_STRING_COLUMNS = (
    "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "NAME_TYPE_SUITE", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE",
    "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "OCCUPATION_TYPE", "ORGANIZATION_TYPE", "FONDKAPREMONT_MODE",
    "HOUSETYPE_MODE", "WALLSMATERIAL_MODE", "EMERGENCYSTATE_MODE",
)
_NUM = ", ".join(APPLICANT_NUMERIC_COLUMNS)
_NUM_AS_DOUBLE = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in APPLICANT_NUMERIC_COLUMNS)
_STR = ", ".join(APPLICANT_STRING_COLUMNS)

UNPIVOT_LONG_SQL = f"""
SELECT SK_ID_CURR, variable, value
FROM (SELECT SK_ID_CURR, {_NUM_AS_DOUBLE} FROM application_train)
UNPIVOT INCLUDE NULLS (value FOR variable IN ({_NUM}))
"""

ONE_HOT_ENCODE_SQL = f"""
WITH b AS (
  SELECT SK_ID_CURR, {_STR} FROM application_train
  UNION ALL SELECT SK_ID_CURR, {_STR} FROM application_test
),
l AS (SELECT SK_ID_CURR, col, v FROM b UNPIVOT INCLUDE NULLS (v FOR col IN ({_STR}))),
vocab AS (SELECT DISTINCT col, v FROM l WHERE v IS NOT NULL UNION ALL SELECT DISTINCT col, NULL FROM l),
ids AS (SELECT DISTINCT SK_ID_CURR FROM b)
SELECT ids.SK_ID_CURR, vocab.col || '_' || coalesce(vocab.v, 'nan') AS feature,
       CAST(CASE WHEN l.v IS NOT DISTINCT FROM vocab.v THEN 1 ELSE 0 END AS INTEGER) AS value
FROM ids CROSS JOIN vocab JOIN l ON l.SK_ID_CURR = ids.SK_ID_CURR AND l.col = vocab.col
"""

MODE_IMPUTE_SQL = f"""
WITH l AS (SELECT col, v FROM (SELECT {_STR} FROM application_train) UNPIVOT (v FOR col IN ({_STR}))),
c AS (SELECT col, v, count(*) AS n FROM l GROUP BY ALL),
m AS (SELECT col, arg_min(v, (-n, v)) AS mode FROM c GROUP BY col),
t AS (
  SELECT SK_ID_CURR, col, v FROM (SELECT SK_ID_CURR, {_STR} FROM application_test)
  UNPIVOT INCLUDE NULLS (v FOR col IN ({_STR}))
),
f AS (SELECT t.SK_ID_CURR, t.col, coalesce(t.v, m.mode) AS v FROM t LEFT JOIN m USING (col))
SELECT SK_ID_CURR, {", ".join(f"max(v) FILTER (WHERE col = '{c}') AS {c}" for c in APPLICANT_STRING_COLUMNS)}
FROM f GROUP BY SK_ID_CURR
"""

_FEATURES = tuple(c for c in APPLICANT_NUMERIC_COLUMNS if c != "TARGET")

MEAN_IMPUTE_SQL = f"""
WITH m AS (SELECT {", ".join(f"avg(CAST({c} AS DOUBLE)) AS m_{c}" for c in _FEATURES)} FROM application_train)
SELECT SK_ID_CURR, {", ".join(f"coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}" for c in _FEATURES)}
FROM application_test, m
"""

MIN_MAX_SCALE_SQL = f"""
WITH r AS (
  SELECT {", ".join(f"CAST(min({c}) AS DOUBLE) AS lo_{c}, CAST(max({c}) AS DOUBLE) AS hi_{c}" for c in _FEATURES)}
  FROM application_train
)
SELECT SK_ID_CURR, {", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 0.0 "
    f"ELSE (CAST({c} AS DOUBLE) - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}" for c in _FEATURES)}
FROM application_test, r
"""

NULL_INDICATORS_SQL = f"""
SELECT SK_ID_CURR, {", ".join(
    f"({c} IS NULL{'' if c in APPLICANT_STRING_COLUMNS else f' OR isnan(CAST({c} AS DOUBLE))'}) AS {c}_is_null"
    for c in APPLICANT_NUMERIC_COLUMNS + APPLICANT_STRING_COLUMNS)}
FROM application_train
"""

NULL_CATEGORY_GUARD_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", "column", null_count, "column" IN ({", ".join(f"'{c}'" for c in KNOWN_NULLABLE)}) AS known
FROM (SELECT {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in APPLICANT_STRING_COLUMNS)} FROM {t})
UNPIVOT (null_count FOR "column" IN ({_STR}))
WHERE null_count > 0"""
    for t in ("application_train", "application_test")
)
