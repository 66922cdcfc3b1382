"""Feature jobs: roll the child and grandchild tables up to one row per
applicant, and assemble the model-ready applicant matrix.

Shape of the work (each arrow is one shuffle on the named key):

    bureau_balance --SK_ID_BUREAU--> per-loan status features
    bureau + those --SK_ID_BUREAU join--> --SK_ID_CURR--> bureau block
    previous_application --SK_ID_CURR--> block
    installments / pos_cash / credit_card --(SK_ID_PREV, SK_ID_CURR)--> --SK_ID_CURR--> blocks
    blocks --full outer joins on SK_ID_CURR (co-partitioned)--> history block
    applications + one-hot --left joins on SK_ID_CURR--> matrix

Aggregation is always partial (map-side) first, so an applicant owning a
large share of the rows does not overload one task.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeat.functions.columns import numeric_columns, sanitize_names, sql_name, string_columns
from riskfeat.operators.encoding import one_hot_block
from riskfeat.operators.quality import DataCheckError, assert_covers, assert_one_row_per_key
from riskfeat.operators.rollup import FeatureBlock, combine_blocks_long, rollup, two_level_rollup, vocabulary
from riskfeat.operators.sampling import assign_split
from riskfeat.session import new_work_dir
from riskfeat.sources.tables import read_table

KEY = "SK_ID_CURR"

# Monthly bureau statuses: 0 on time, 1-5 growing arrears, C closed, X unknown.
BUREAU_STATUSES = ("0", "1", "2", "3", "4", "5", "C", "X")
# Latest statuses that mean arrears (status 1 is not counted) and default.
ARREARS_STATUSES = ("2", "3", "4", "5")
DEFAULT_STATUSES = ("4", "5")

# Credit types kept as their own level; everything else becomes Other.
KEPT_CREDIT_TYPES = (
    "Consumer credit",
    "Credit card",
    "Car loan",
    "Mortgage",
    "Microloan",
    "Loan for business development",
)

# Prefixes of the rolled-up history feature families.
HISTORY_PREFIXES = (
    "bureau_",
    "previous_application_",
    "installments_payments_",
    "pos_cash_balance_",
    "credit_card_balance_",
)


def bureau_status_block(bureau_balance: DataFrame, prefix: str = "bureau_balance_") -> FeatureBlock:
    """Per bureau loan: month count, status totals and the latest status.

    One aggregation: the latest month is max(MONTHS_BALANCE), and a status is
    "latest" when its own largest month equals it, so a loan reporting two
    statuses for its latest month gets both flags without a self-join.
    """
    key = "SK_ID_BUREAU"
    month, status = F.col("MONTHS_BALANCE"), F.col("STATUS")
    aggs = [F.count(F.lit(1)).alias("MONTH_COUNT")]
    aggs += [F.count_if(status == F.lit(s)).alias(f"total_STATUS_{s}") for s in BUREAU_STATUSES]
    aggs.append(F.max(month).alias("_latest"))
    aggs += [F.max(F.when(status == F.lit(s), month)).alias(f"_m{s}") for s in BUREAU_STATUSES]
    per_loan = bureau_balance.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    latest = {s: F.coalesce((F.col(f"_m{s}") == F.col("_latest")).cast("int"), F.lit(0)) for s in BUREAU_STATUSES}

    def any_of(statuses):
        return F.greatest(*[latest[s] for s in statuses])

    cols = [("MONTH_COUNT", F.col("MONTH_COUNT"))]
    cols += [(f"total_STATUS_{s}", F.col(f"total_STATUS_{s}")) for s in BUREAU_STATUSES]
    cols += [(f"latest_STATUS_{s}", latest[s]) for s in BUREAU_STATUSES]
    cols.append(("age_of_latest_bureau_loan_status", -F.col("_latest")))
    cols.append(("latest_in_arrears", any_of(ARREARS_STATUSES)))
    cols.append(("latest_in_default", any_of(DEFAULT_STATUSES)))
    frame = per_loan.select(F.col(key), *[e.alias(f"f{i}") for i, (_, e) in enumerate(cols)])
    return FeatureBlock(frame, key, [(f"f{i}", prefix + n) for i, (n, _) in enumerate(cols)])


def bureau_loan_status_features(spark: SparkSession, data_dir: str, check: bool = True) -> DataFrame:
    """One row per bureau loan with its status-history features (wide)."""
    block = bureau_status_block(read_table(spark, data_dir, "bureau_balance"))
    wide = block.wide()
    if check:
        wide = wide.persist()
        assert_one_row_per_key(wide, "SK_ID_BUREAU", "bureau loan status features")
    return wide


def level_features(df: DataFrame, cols: list[str], wide: bool) -> dict:
    """Roll-up arguments that count the levels of ``cols``: as columns, which
    limits their number, or in long rows only."""
    return {"categorical": vocabulary(df, cols)} if wide else {"counted": cols}


def bureau_block(bureau: DataFrame, bureau_balance: DataFrame, prefix: str = "bureau_", wide: bool = False) -> FeatureBlock:
    """Per applicant: statistics of bureau loans enriched with their status
    features, and counts of each credit level (raw and bucketed type)."""
    status = bureau_status_block(bureau_balance).wide()
    loans = bureau.withColumn(
        "CREDIT_TYPE_CATEGORY",
        F.when(F.col("CREDIT_TYPE").isin(*KEPT_CREDIT_TYPES), F.col("CREDIT_TYPE")).otherwise(F.lit("Other")),
    ).join(status, "SK_ID_BUREAU", "left")
    numeric = numeric_columns(loans, exclude=(KEY, "SK_ID_BUREAU"))
    cats = ["CREDIT_ACTIVE", "CREDIT_CURRENCY", "CREDIT_TYPE", "CREDIT_TYPE_CATEGORY"]
    return rollup(loans, KEY, numeric, prefix=prefix, **level_features(loans, cats, wide))


def bureau_applicant_features(spark: SparkSession, data_dir: str, check: bool = True) -> DataFrame:
    """Bureau features per applicant as long (SK_ID_CURR, feature, value) rows."""
    bureau = read_table(spark, data_dir, "bureau")
    block = bureau_block(bureau, read_table(spark, data_dir, "bureau_balance"))
    if check:
        block.frame = block.frame.persist()
        assert_one_row_per_key(block.frame, KEY, "bureau applicant features")
        assert_covers(block.frame, bureau, KEY, "bureau applicant features")
    return block.long()


def previous_application_block(prev: DataFrame, prefix: str = "previous_application_", wide: bool = False) -> FeatureBlock:
    """Per applicant: statistics of every numeric column of earlier
    applications (the loan id excluded) and counts of every category level."""
    numeric = numeric_columns(prev, exclude=(KEY, "SK_ID_PREV"))
    return rollup(prev, KEY, numeric, prefix=prefix, **level_features(prev, string_columns(prev), wide))


def installments_block(inst: DataFrame, prefix: str = "installments_payments_") -> FeatureBlock:
    """Two-level roll-up of instalment payments: per loan, then per applicant."""
    numeric = numeric_columns(inst, exclude=(KEY, "SK_ID_PREV"))
    return two_level_rollup(inst, KEY, "SK_ID_PREV", numeric, prefix=prefix)


def monthly_balance_block(df: DataFrame, prefix: str, wide: bool = False) -> FeatureBlock:
    """Two-level roll-up of a monthly balance table, with contract-status
    counts summed over the applicant's loans."""
    numeric = numeric_columns(df, exclude=(KEY, "SK_ID_PREV"))
    return two_level_rollup(df, KEY, "SK_ID_PREV", numeric, prefix=prefix, **level_features(df, ["NAME_CONTRACT_STATUS"], wide))


def _block_job(block: FeatureBlock, what: str, check: bool) -> DataFrame:
    if check:
        block.frame = block.frame.persist()
        assert_one_row_per_key(block.frame, KEY, what)
    return block.long()


def previous_application_features(spark: SparkSession, data_dir: str, check: bool = True) -> DataFrame:
    prev = read_table(spark, data_dir, "previous_application")
    return _block_job(previous_application_block(prev), "previous application features", check)


def installments_features(spark: SparkSession, data_dir: str, check: bool = True) -> DataFrame:
    inst = read_table(spark, data_dir, "installments_payments")
    return _block_job(installments_block(inst), "installments features", check)


def pos_cash_features(spark: SparkSession, data_dir: str, check: bool = True) -> DataFrame:
    pos = read_table(spark, data_dir, "pos_cash_balance")
    return _block_job(monthly_balance_block(pos, "pos_cash_balance_"), "point-of-sale features", check)


def credit_card_features(spark: SparkSession, data_dir: str, check: bool = True) -> DataFrame:
    cc = read_table(spark, data_dir, "credit_card_balance")
    return _block_job(monthly_balance_block(cc, "credit_card_balance_"), "credit card features", check)


def history_blocks(spark: SparkSession, data_dir: str, wide: bool = False) -> list[FeatureBlock]:
    return [
        previous_application_block(read_table(spark, data_dir, "previous_application"), wide=wide),
        installments_block(read_table(spark, data_dir, "installments_payments")),
        monthly_balance_block(read_table(spark, data_dir, "pos_cash_balance"), "pos_cash_balance_", wide),
        monthly_balance_block(read_table(spark, data_dir, "credit_card_balance"), "credit_card_balance_", wide),
    ]


def history_features_combined(spark: SparkSession, data_dir: str, check: bool = True) -> DataFrame:
    """All four history blocks as long rows over every applicant found in any
    of them; a block that lacks the applicant gives nulls for its features.

    The blocks are unioned as long rows rather than joined wide, so only
    applicant ids are shuffled to find who each block lacks.
    """
    blocks = history_blocks(spark, data_dir)
    if check:
        for b in blocks:
            b.frame = b.frame.persist()
            assert_one_row_per_key(b.frame, KEY, "history block")
    out = combine_blocks_long(blocks)
    if check:
        counts = out.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(KEY).alias("applicants")).first()
        rows, applicants = counts["rows"], counts["applicants"]
        features = sum(b.n_features() for b in blocks)
        if rows != applicants * features:
            raise DataCheckError(
                f"combined history features: {rows} rows for {applicants} applicants x {features} features"
            )
    return out


def labelled_split(train: DataFrame, seed: int = 42) -> DataFrame:
    """(SK_ID_CURR, split) of the labelled applicants: exact 60/20/20."""
    return assign_split(train.select(KEY), KEY, seed=seed)


def build_applicant_matrix(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    check: bool = True,
    history: bool = True,
) -> tuple[DataFrame, dict[str, str]]:
    """The model-ready frame and the mapping from feature name to column name.

    Applicant string columns become one-hot indicators over the levels of both
    applicant tables (plus ``<col>_nan``); numeric columns pass unchanged; the
    bureau and history blocks are left-joined; names are sanitised; ``split``
    is train/dev/test for labelled applicants and ``unlabelled`` otherwise.
    """
    train = read_table(spark, data_dir, "application_train")
    test = read_table(spark, data_dir, "application_test")
    apps = train.unionByName(test, allowMissingColumns=True)
    cats = string_columns(apps)
    levels = vocabulary(apps, cats)
    keep = [c for c in apps.columns if c not in cats and c != KEY]
    onehot = one_hot_block(apps, KEY, levels, keep=keep)
    frame = onehot.frame
    features = [(c, c) for c in keep] + onehot.features
    if history:
        bureau = bureau_block(read_table(spark, data_dir, "bureau"), read_table(spark, data_dir, "bureau_balance"), wide=True)
        for k, b in enumerate([bureau, *history_blocks(spark, data_dir, wide=True)]):
            renamed = b.frame.selectExpr(KEY, *[f"{sql_name(i)} AS {sql_name(f'b{k}_{i}')}" for i, _ in b.features])
            frame = frame.join(renamed, KEY, "left")
            features += [(f"b{k}_{i}", n) for i, n in b.features]
    names = [KEY] + [n for _, n in features]
    seen: set[str] = set()
    dups = sorted({n for n in names if n in seen or seen.add(n)})
    if dups:
        raise ValueError(f"duplicate feature names: {dups[:10]}")
    mapping = sanitize_names(names + ["split"])
    split = labelled_split(train, seed)
    out = frame.join(split, KEY, "left").selectExpr(
        f"{KEY} AS {sql_name(mapping[KEY])}",
        *[f"{sql_name(i)} AS {sql_name(mapping[n])}" for i, n in features],
        f"coalesce(split, 'unlabelled') AS {sql_name(mapping['split'])}",
    )
    return out, mapping


def applicant_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = 42,
    check: bool = True,
) -> DataFrame:
    """Build the matrix, write it as Parquet partitioned by split (with the
    name mapping beside it), check it and return it read back from storage."""
    out_dir = out_dir or new_work_dir(spark, "matrix")
    frame, mapping = build_applicant_matrix(spark, data_dir, seed=seed)
    frame.write.mode("errorifexists").partitionBy("split").parquet(f"{out_dir}/matrix")
    spark.createDataFrame(sorted(mapping.items()), "original string, sanitized string").coalesce(1).write.mode(
        "errorifexists"
    ).json(f"{out_dir}/names")
    matrix = spark.read.parquet(f"{out_dir}/matrix")
    if check:
        apps = read_table(spark, data_dir, "application_train").select(KEY).unionByName(
            read_table(spark, data_dir, "application_test").select(KEY)
        )
        assert_one_row_per_key(matrix, KEY, "applicant feature matrix")
        assert_covers(matrix, apps, KEY, "applicant feature matrix")
    front = [KEY, "TARGET", "split"]
    return matrix.select(*front, *[c for c in matrix.columns if c not in front])


def name_mapping_json(mapping: dict[str, str]) -> str:
    return json.dumps(mapping, sort_keys=True)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

BUREAU_LOAN_STATUS_FEATURES_SQL = """
WITH l AS (SELECT SK_ID_BUREAU, max(MONTHS_BALANCE) AS m FROM bureau_balance GROUP BY SK_ID_BUREAU),
latest AS (
  SELECT b.SK_ID_BUREAU, l.m,
    max(CASE WHEN STATUS = '0' THEN 1 ELSE 0 END) AS s0, max(CASE WHEN STATUS = '1' THEN 1 ELSE 0 END) AS s1,
    max(CASE WHEN STATUS = '2' THEN 1 ELSE 0 END) AS s2, max(CASE WHEN STATUS = '3' THEN 1 ELSE 0 END) AS s3,
    max(CASE WHEN STATUS = '4' THEN 1 ELSE 0 END) AS s4, max(CASE WHEN STATUS = '5' THEN 1 ELSE 0 END) AS s5,
    max(CASE WHEN STATUS = 'C' THEN 1 ELSE 0 END) AS sc, max(CASE WHEN STATUS = 'X' THEN 1 ELSE 0 END) AS sx
  FROM bureau_balance b JOIN l ON b.SK_ID_BUREAU = l.SK_ID_BUREAU AND b.MONTHS_BALANCE = l.m
  GROUP BY b.SK_ID_BUREAU, l.m
),
tot AS (
  SELECT SK_ID_BUREAU, count(*) AS n,
    count(*) FILTER (WHERE STATUS = '0') AS t0, count(*) FILTER (WHERE STATUS = '1') AS t1,
    count(*) FILTER (WHERE STATUS = '2') AS t2, count(*) FILTER (WHERE STATUS = '3') AS t3,
    count(*) FILTER (WHERE STATUS = '4') AS t4, count(*) FILTER (WHERE STATUS = '5') AS t5,
    count(*) FILTER (WHERE STATUS = 'C') AS tc, count(*) FILTER (WHERE STATUS = 'X') AS tx
  FROM bureau_balance GROUP BY SK_ID_BUREAU
)
SELECT tot.SK_ID_BUREAU,
  n AS bureau_balance_MONTH_COUNT,
  t0 AS bureau_balance_total_STATUS_0, t1 AS bureau_balance_total_STATUS_1, t2 AS bureau_balance_total_STATUS_2,
  t3 AS bureau_balance_total_STATUS_3, t4 AS bureau_balance_total_STATUS_4, t5 AS bureau_balance_total_STATUS_5,
  tc AS bureau_balance_total_STATUS_C, tx AS bureau_balance_total_STATUS_X,
  CAST(s0 AS INTEGER) AS bureau_balance_latest_STATUS_0, CAST(s1 AS INTEGER) AS bureau_balance_latest_STATUS_1,
  CAST(s2 AS INTEGER) AS bureau_balance_latest_STATUS_2, CAST(s3 AS INTEGER) AS bureau_balance_latest_STATUS_3,
  CAST(s4 AS INTEGER) AS bureau_balance_latest_STATUS_4, CAST(s5 AS INTEGER) AS bureau_balance_latest_STATUS_5,
  CAST(sc AS INTEGER) AS bureau_balance_latest_STATUS_C, CAST(sx AS INTEGER) AS bureau_balance_latest_STATUS_X,
  -m AS bureau_balance_age_of_latest_bureau_loan_status,
  CAST(greatest(s2, s3, s4, s5) AS INTEGER) AS bureau_balance_latest_in_arrears,
  CAST(greatest(s4, s5) AS INTEGER) AS bureau_balance_latest_in_default
FROM tot JOIN latest USING (SK_ID_BUREAU)
"""

INSTALLMENTS_FEATURES_SQL = """
WITH raw AS (
  SELECT SK_ID_CURR, SK_ID_PREV,
    CAST(NUM_INSTALMENT_VERSION AS DOUBLE) AS NUM_INSTALMENT_VERSION,
    CAST(NUM_INSTALMENT_NUMBER AS DOUBLE) AS NUM_INSTALMENT_NUMBER,
    CAST(DAYS_INSTALMENT AS DOUBLE) AS DAYS_INSTALMENT,
    CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS DAYS_ENTRY_PAYMENT,
    CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS AMT_INSTALMENT,
    CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS AMT_PAYMENT
  FROM installments_payments
),
l AS (
  SELECT SK_ID_CURR, SK_ID_PREV, col, x FROM raw UNPIVOT INCLUDE NULLS (x FOR col IN (NUM_INSTALMENT_VERSION,
    NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, DAYS_ENTRY_PAYMENT, AMT_INSTALMENT, AMT_PAYMENT))
),
one AS (
  SELECT SK_ID_CURR, SK_ID_PREV, col, avg(x) AS "mean", coalesce(sum(x), 0) AS "sum", min(x) AS "min", max(x) AS "max"
  FROM l GROUP BY ALL
),
one_long AS (SELECT SK_ID_CURR, col, s1, v FROM one UNPIVOT INCLUDE NULLS (v FOR s1 IN ("mean", "sum", "min", "max"))),
two AS (
  SELECT SK_ID_CURR, col, s1, avg(v) AS "mean", coalesce(sum(v), 0) AS "sum", min(v) AS "min", max(v) AS "max"
  FROM one_long GROUP BY ALL
),
two_long AS (SELECT SK_ID_CURR, col, s1, s2, value FROM two UNPIVOT INCLUDE NULLS (value FOR s2 IN ("mean", "sum", "min", "max")))
SELECT SK_ID_CURR, 'installments_payments_' || col || '_' || s1 || '_' || s2 AS feature, CAST(value AS DOUBLE) AS value
FROM two_long
"""

# History columns named by the reference SQL below.
PREVIOUS_APPLICATION_NUMERIC_COLUMNS = (
    "AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT", "AMT_DOWN_PAYMENT", "AMT_GOODS_PRICE", "HOUR_APPR_PROCESS_START",
    "DAYS_DECISION", "CNT_PAYMENT", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION", "DAYS_TERMINATION",
    "NFLAG_INSURED_ON_APPROVAL",
)
PREVIOUS_APPLICATION_STRING_COLUMNS = (
    "NAME_CONTRACT_TYPE", "WEEKDAY_APPR_PROCESS_START", "NAME_CASH_LOAN_PURPOSE", "NAME_CONTRACT_STATUS",
    "NAME_PAYMENT_TYPE", "CODE_REJECT_REASON", "NAME_TYPE_SUITE", "NAME_CLIENT_TYPE", "NAME_YIELD_GROUP",
)
POS_CASH_NUMERIC_COLUMNS = ("MONTHS_BALANCE", "CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE", "SK_DPD", "SK_DPD_DEF")
CREDIT_CARD_NUMERIC_COLUMNS = (
    "MONTHS_BALANCE", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "AMT_DRAWINGS_ATM_CURRENT", "AMT_DRAWINGS_CURRENT",
    "AMT_PAYMENT_CURRENT", "AMT_INST_MIN_REGULARITY", "CNT_DRAWINGS_CURRENT", "CNT_INSTALMENT_MATURE_CUM", "SK_DPD",
)


def _as_double_sql(cols: tuple[str, ...]) -> str:
    return ", ".join(f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS {c}" for c in cols)


def _category_counts_sql(table: str, prefix: str, cols: tuple[str, ...]) -> str:
    """Per applicant, rows with each level of each string column (0 when absent)."""
    names = ", ".join(cols)
    return f"""
SELECT ids.SK_ID_CURR, '{prefix}COUNT_' || lv.col || '_' || lv.v AS feature, CAST(coalesce(c.n, 0) AS DOUBLE) AS value
FROM (SELECT DISTINCT SK_ID_CURR FROM {table}) ids
CROSS JOIN (SELECT DISTINCT col, v FROM (SELECT {names} FROM {table}) UNPIVOT (v FOR col IN ({names}))) lv
LEFT JOIN (
  SELECT SK_ID_CURR, col, v, count(*) AS n
  FROM (SELECT SK_ID_CURR, {names} FROM {table}) UNPIVOT (v FOR col IN ({names})) GROUP BY ALL
) c ON c.SK_ID_CURR IS NOT DISTINCT FROM ids.SK_ID_CURR AND c.col = lv.col AND c.v = lv.v
"""


def _two_level_sql(table: str, prefix: str, numeric: tuple[str, ...], strings: tuple[str, ...]) -> str:
    """Stats per (loan, applicant), stats of those per applicant, plus level counts."""
    return f"""
WITH raw AS (SELECT SK_ID_CURR, SK_ID_PREV, {_as_double_sql(numeric)} FROM {table}),
l AS (SELECT SK_ID_CURR, SK_ID_PREV, col, x FROM raw UNPIVOT INCLUDE NULLS (x FOR col IN ({", ".join(numeric)}))),
one AS (
  SELECT SK_ID_CURR, SK_ID_PREV, col, avg(x) AS "mean", coalesce(sum(x), 0) AS "sum", min(x) AS "min", max(x) AS "max"
  FROM l GROUP BY ALL
),
one_long AS (SELECT SK_ID_CURR, col, s1, v FROM one UNPIVOT INCLUDE NULLS (v FOR s1 IN ("mean", "sum", "min", "max"))),
two AS (
  SELECT SK_ID_CURR, col, s1, avg(v) AS "mean", coalesce(sum(v), 0) AS "sum", min(v) AS "min", max(v) AS "max"
  FROM one_long GROUP BY ALL
),
two_long AS (SELECT SK_ID_CURR, col, s1, s2, value FROM two UNPIVOT INCLUDE NULLS (value FOR s2 IN ("mean", "sum", "min", "max")))
SELECT SK_ID_CURR, '{prefix}' || col || '_' || s1 || '_' || s2 AS feature, CAST(value AS DOUBLE) AS value FROM two_long
UNION ALL {_category_counts_sql(table, prefix, strings)}
"""


PREVIOUS_APPLICATION_FEATURES_SQL = f"""
WITH raw AS (SELECT SK_ID_CURR, {_as_double_sql(PREVIOUS_APPLICATION_NUMERIC_COLUMNS)} FROM previous_application),
l AS (
  SELECT SK_ID_CURR, col, x FROM raw
  UNPIVOT INCLUDE NULLS (x FOR col IN ({", ".join(PREVIOUS_APPLICATION_NUMERIC_COLUMNS)}))
),
one AS (
  SELECT SK_ID_CURR, col, avg(x) AS "mean", coalesce(sum(x), 0) AS "sum", min(x) AS "min", max(x) AS "max"
  FROM l GROUP BY ALL
)
SELECT SK_ID_CURR, 'previous_application_' || col || '_' || s AS feature, CAST(value AS DOUBLE) AS value
FROM one UNPIVOT INCLUDE NULLS (value FOR s IN ("mean", "sum", "min", "max"))
UNION ALL {_category_counts_sql("previous_application", "previous_application_", PREVIOUS_APPLICATION_STRING_COLUMNS)}
"""

POS_CASH_FEATURES_SQL = _two_level_sql(
    "pos_cash_balance", "pos_cash_balance_", POS_CASH_NUMERIC_COLUMNS, ("NAME_CONTRACT_STATUS",)
)
CREDIT_CARD_FEATURES_SQL = _two_level_sql(
    "credit_card_balance", "credit_card_balance_", CREDIT_CARD_NUMERIC_COLUMNS, ("NAME_CONTRACT_STATUS",)
)

BUREAU_NUMERIC_COLUMNS = (
    "DAYS_CREDIT", "CREDIT_DAY_OVERDUE", "DAYS_CREDIT_ENDDATE", "DAYS_ENDDATE_FACT", "AMT_CREDIT_MAX_OVERDUE",
    "CNT_CREDIT_PROLONG", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_OVERDUE", "DAYS_CREDIT_UPDATE",
    "AMT_ANNUITY",
)
# The per-loan status features of BUREAU_LOAN_STATUS_FEATURES_SQL.
BUREAU_STATUS_FEATURE_COLUMNS = (
    ("bureau_balance_MONTH_COUNT",)
    + tuple(f"bureau_balance_total_STATUS_{s}" for s in BUREAU_STATUSES)
    + tuple(f"bureau_balance_latest_STATUS_{s}" for s in BUREAU_STATUSES)
    + ("bureau_balance_age_of_latest_bureau_loan_status", "bureau_balance_latest_in_arrears",
       "bureau_balance_latest_in_default")
)
_BUREAU_ROLLED = BUREAU_NUMERIC_COLUMNS + BUREAU_STATUS_FEATURE_COLUMNS

BUREAU_APPLICANT_FEATURES_SQL = f"""
WITH st AS ({BUREAU_LOAN_STATUS_FEATURES_SQL}),
b AS (
  SELECT *, CASE WHEN CREDIT_TYPE IN ({", ".join(f"'{t}'" for t in KEPT_CREDIT_TYPES)}) THEN CREDIT_TYPE ELSE 'Other' END
         AS CREDIT_TYPE_CATEGORY
  FROM bureau
),
raw AS (SELECT b.SK_ID_CURR, {_as_double_sql(_BUREAU_ROLLED)} FROM b LEFT JOIN st ON st.SK_ID_BUREAU = b.SK_ID_BUREAU),
l AS (SELECT SK_ID_CURR, col, x FROM raw UNPIVOT INCLUDE NULLS (x FOR col IN ({", ".join(_BUREAU_ROLLED)}))),
one AS (
  SELECT SK_ID_CURR, col, avg(x) AS "mean", coalesce(sum(x), 0) AS "sum", min(x) AS "min", max(x) AS "max"
  FROM l GROUP BY ALL
)
SELECT SK_ID_CURR, 'bureau_' || col || '_' || s AS feature, CAST(value AS DOUBLE) AS value
FROM one UNPIVOT INCLUDE NULLS (value FOR s IN ("mean", "sum", "min", "max"))
UNION ALL {_category_counts_sql("b", "bureau_", ("CREDIT_ACTIVE", "CREDIT_CURRENCY", "CREDIT_TYPE", "CREDIT_TYPE_CATEGORY"))}
"""

HISTORY_FEATURES_COMBINED_SQL = f"""
WITH blocks AS (
  SELECT * FROM ({PREVIOUS_APPLICATION_FEATURES_SQL})
  UNION ALL SELECT * FROM ({INSTALLMENTS_FEATURES_SQL})
  UNION ALL SELECT * FROM ({POS_CASH_FEATURES_SQL})
  UNION ALL SELECT * FROM ({CREDIT_CARD_FEATURES_SQL})
)
SELECT ids.SK_ID_CURR, feats.feature, blocks.value
FROM (SELECT DISTINCT SK_ID_CURR FROM blocks) ids
CROSS JOIN (SELECT DISTINCT feature FROM blocks) feats
LEFT JOIN blocks ON blocks.SK_ID_CURR IS NOT DISTINCT FROM ids.SK_ID_CURR AND blocks.feature = feats.feature
"""
