"""How applicants repaid: behaviour per applicant, moves between arrears
statuses, time until loans fall behind, and debts and records at a given day.

What happened to an applicant over time is first added up by day, and days are
few, so that an applicant who owns a tenth of all payments is no more than a few
thousand rows where events have to be in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfeat.sources.tables import read_table

KEY = "SK_ID_CURR"
# What tells an applicant's instalments apart; several payments may go to one.
INSTALMENT = ("SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT")


def payments_by_instalment(payments: DataFrame) -> DataFrame:
    """One row for each instalment with its first and last payment day, the
    number of parts with an amount, and their sum. Repeated rows count once."""
    return (
        payments.distinct()
        .groupBy(KEY, *INSTALMENT)
        .agg(
            F.min("DAYS_ENTRY_PAYMENT").alias("first_paid"),
            F.max("DAYS_ENTRY_PAYMENT").alias("last_paid"),
            F.count("AMT_PAYMENT").alias("parts"),
            F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("paid"),
        )
    )


def repayment_behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and unpaid instalments, worst delay, and amounts paid and due of
    every applicant, with the parts of a payment put together."""
    delay = F.col("last_paid") - F.col("DAYS_INSTALMENT")
    found = payments_by_instalment(read_table(spark, data_dir, "installments_payments")).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("instalments"),
        F.count_if(delay > 0).alias("late"),
        F.count_if(F.col("parts") == 0).alias("unpaid"),
        F.max(F.greatest(delay, delay * 0)).cast("double").alias("max_days_late"),
        F.coalesce(F.sum("AMT_INSTALMENT"), F.lit(0.0)).alias("amount_due"),
        F.sum("paid").alias("amount_paid"),
    )
    return found.withColumn("paid_share", F.when(F.col("amount_due") != 0, F.col("amount_paid") / F.col("amount_due")))


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each monthly status of a bureau loan is followed by each status
    one month later.

    Every report is looked at twice: as the later one in its month, and as the
    earlier one in the next. So each pair meets in one group, without a join.
    """
    reports = read_table(spark, data_dir, "bureau_balance")
    seen = F.inline(
        F.array(
            F.struct(F.col("MONTHS_BALANCE").alias("month"), F.lit(None).cast("string").alias("earlier"), F.col("STATUS").alias("later")),
            F.struct((F.col("MONTHS_BALANCE") + 1).alias("month"), F.col("STATUS").alias("earlier"), F.lit(None).cast("string").alias("later")),
        )
    )
    months = reports.select("SK_ID_BUREAU", seen).groupBy("SK_ID_BUREAU", "month").agg(F.collect_set("earlier").alias("earlier"), F.collect_set("later").alias("later"))
    pairs = months.select(F.explode("earlier").alias("from_status"), "later").select("from_status", F.explode("later").alias("to_status"))
    counted = pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))
    # one row for each pair of statuses
    whole = F.sum("transitions").over(Window.partitionBy("from_status"))
    return counted.withColumn("share", F.col("transitions") / whole)


def arrears_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of earlier loans of each contract type that hasn't fallen
    seriously behind by each month. Loans with short histories count as long as
    they were seen (Kaplan and Meier's estimate)."""
    due, paid = F.col("DAYS_INSTALMENT"), F.col("DAYS_ENTRY_PAYMENT")
    bad = (paid - due > 30) | (paid.isNull() & F.col("AMT_PAYMENT").isNull() & (due < -30))
    loans = read_table(spark, data_dir, "installments_payments").groupBy("SK_ID_PREV").agg(
        F.min(due).alias("first"), F.max(due).alias("last"), F.min(F.when(bad, due)).alias("first_bad")
    )
    month = F.floor((F.coalesce("first_bad", "last") - F.col("first")) / 30).cast("long")
    types = read_table(spark, data_dir, "previous_application").select("SK_ID_PREV", "NAME_CONTRACT_TYPE")
    ended = loans.join(types, "SK_ID_PREV", "left").groupBy("NAME_CONTRACT_TYPE", month.alias("month"))
    ended = ended.agg(F.count(F.lit(1)).alias("ended"), F.count("first_bad").alias("fell_behind"))
    # one row for each type and month
    by_month = Window.partitionBy("NAME_CONTRACT_TYPE").orderBy("month")
    at_risk = ended.withColumn("at_risk", F.sum("ended").over(by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    kept = F.product(1 - F.col("fell_behind") / F.col("at_risk")).over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.select("NAME_CONTRACT_TYPE", "month", "at_risk", "fell_behind", kept.alias("survival"))


def events(day: Column, **amounts: Column | int) -> Column:
    """An event's day and what it adds to each running total."""
    return F.struct(day.cast("double").alias("day"), *[(a if isinstance(a, Column) else F.lit(a)).cast("double").alias(n) for n, a in amounts.items()])


def history_at_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every earlier application with the applicant's applications, payments and
    overdue instalments from the days before it was decided."""
    totals = ("earlier_applications", "earlier_refused", "payments", "late_payments", "amount_paid", "overdue_instalments")

    def daily(df: DataFrame, *found: Column) -> DataFrame:
        rows = df.select(KEY, F.explode(F.array(*found)).alias("event")).where("event.day IS NOT NULL")
        return rows.select(KEY, *[F.coalesce(F.col("event").getField(c), F.lit(0.0)).alias(c) for c in ("day", *totals)])

    def event(day: Column, **amounts) -> Column:
        return events(day, **{t: amounts.get(t, 0) for t in totals})

    applications = read_table(spark, data_dir, "previous_application")
    payments = read_table(spark, data_dir, "installments_payments").distinct()
    refused = (F.col("NAME_CONTRACT_STATUS") == "Refused").cast("int")
    decided = daily(applications, event(F.col("DAYS_DECISION"), earlier_applications=1, earlier_refused=refused))
    late = (F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")).cast("int")
    paid = daily(payments, event(F.col("DAYS_ENTRY_PAYMENT"), payments=1, late_payments=late, amount_paid=F.col("AMT_PAYMENT")))
    # an instalment is overdue from its due day until its first payment
    due, first_paid = F.col("DAYS_INSTALMENT"), F.col("first_paid")
    unpaid = payments_by_instalment(payments).where(first_paid.isNull() | (first_paid > due))
    overdue = daily(unpaid, event(due, overdue_instalments=1), event(first_paid, overdue_instalments=-1))

    by_day = decided.unionByName(paid).unionByName(overdue).groupBy(KEY, "day").agg(*[F.sum(t).alias(t) for t in totals])
    before = Window.partitionBy(KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = by_day.select(KEY, "day", *[F.coalesce(F.sum(t).over(before), F.lit(0.0)).alias(t) for t in totals])
    on_day = applications.select("SK_ID_PREV", KEY, F.col("DAYS_DECISION").cast("double").alias("day")).join(known, [KEY, "day"])
    return on_day.select("SK_ID_PREV", KEY, *[F.col(t) if t == "amount_paid" else F.col(t).cast("long").alias(t) for t in totals])


def peak_open_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most bureau loans, and the largest credit total, that each applicant
    ever had open on one day."""
    start = F.col("DAYS_CREDIT")
    ended = F.coalesce("DAYS_ENDDATE_FACT", F.when(F.col("CREDIT_ACTIVE") == "Closed", F.col("DAYS_CREDIT_UPDATE")))
    # day 1 stands for a loan still open on day 0
    end = F.least(F.coalesce(ended, F.lit(1)), F.lit(1))
    amount = F.greatest(F.coalesce("AMT_CREDIT_SUM", F.lit(0.0)), F.lit(0.0))
    loans = read_table(spark, data_dir, "bureau").select(KEY, start.alias("start"), end.alias("end"), amount.alias("amount"))
    changes = F.array(events(F.col("start"), loans=1, amount=F.col("amount")), events(F.col("end"), loans=-1, amount=-F.col("amount")))
    by_day = loans.where("start < end").select(KEY, F.explode(changes).alias("change")).groupBy(KEY, "change.day")
    by_day = by_day.agg(F.sum("change.loans").alias("loans"), F.sum("change.amount").alias("amount"))
    so_far = Window.partitionBy(KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_on = by_day.select(KEY, "day", F.sum("loans").over(so_far).alias("loans"), F.sum("amount").over(so_far).alias("amount"))
    peaks = open_on.where("day <= 0").groupBy(KEY).agg(
        F.max(F.struct("loans", (-F.col("day")).alias("ago"))).alias("peak"), F.max("amount").alias("peak_amount")
    )
    counted = loans.groupBy(KEY).agg(F.count(F.lit(1)).alias("loans"), F.count_if((F.col("start") < F.col("end")) & (F.col("end") == 1)).alias("open_now"))
    return counted.join(peaks, KEY, "left").select(
        KEY,
        "loans",
        "open_now",
        F.coalesce(F.col("peak.loans").cast("long"), F.lit(0)).alias("peak_loans"),
        (-F.col("peak.ago")).cast("long").alias("peak_day"),
        F.coalesce("peak_amount", F.lit(0.0)).alias("peak_amount"),
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

_PAYMENTS = """
SELECT DISTINCT * REPLACE (CASE WHEN NOT isnan(AMT_PAYMENT) THEN AMT_PAYMENT END AS AMT_PAYMENT,
  CASE WHEN NOT isnan(DAYS_ENTRY_PAYMENT) THEN DAYS_ENTRY_PAYMENT END AS DAYS_ENTRY_PAYMENT) FROM installments_payments"""

REPAYMENT_BEHAVIOUR_FEATURES_SQL = f"""
WITH p AS ({_PAYMENTS}),
i AS (
  SELECT SK_ID_CURR, AMT_INSTALMENT, max(DAYS_ENTRY_PAYMENT) - DAYS_INSTALMENT AS delay, count(AMT_PAYMENT) AS parts, sum(AMT_PAYMENT) AS paid
  FROM p GROUP BY SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT
)
SELECT SK_ID_CURR, count(*) AS instalments, count(*) FILTER (WHERE delay > 0) AS late, count(*) FILTER (WHERE parts = 0) AS unpaid,
  CASE WHEN max(delay) < 0 THEN 0 ELSE max(delay) END::DOUBLE AS max_days_late, sum(AMT_INSTALMENT) AS amount_due,
  coalesce(sum(paid), 0) AS amount_paid, coalesce(sum(paid), 0) / nullif(sum(AMT_INSTALMENT), 0) AS paid_share
FROM i GROUP BY SK_ID_CURR
"""

STATUS_ROLL_RATES_SQL = """
WITH r AS (SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance)
SELECT a.STATUS AS from_status, b.STATUS AS to_status, count(*) AS transitions,
  count(*) / sum(count(*)) OVER (PARTITION BY a.STATUS) AS share
FROM r a JOIN r b ON b.SK_ID_BUREAU = a.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1
GROUP BY a.STATUS, b.STATUS
"""

ARREARS_SURVIVAL_CURVES_SQL = f"""
WITH p AS ({_PAYMENTS}),
m AS (
  SELECT SK_ID_PREV, floor((DAYS_INSTALMENT - min(DAYS_INSTALMENT) OVER (PARTITION BY SK_ID_PREV)) / 30)::BIGINT AS month,
    coalesce(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 30, AMT_PAYMENT IS NULL AND DAYS_INSTALMENT < -30) AS bad
  FROM p
),
l AS (SELECT SK_ID_PREV, bool_or(bad) AS fell, coalesce(min(month) FILTER (WHERE bad), max(month)) AS month FROM m GROUP BY SK_ID_PREV),
t AS (SELECT l.*, NAME_CONTRACT_TYPE FROM l LEFT JOIN previous_application USING (SK_ID_PREV)),
e AS (SELECT DISTINCT NAME_CONTRACT_TYPE, month FROM t),
r AS (
  SELECT e.NAME_CONTRACT_TYPE, e.month, count(*) AS at_risk, count(*) FILTER (WHERE t.fell AND t.month = e.month) AS fell_behind
  FROM e JOIN t ON t.NAME_CONTRACT_TYPE IS NOT DISTINCT FROM e.NAME_CONTRACT_TYPE AND t.month >= e.month GROUP BY ALL
)
SELECT *, product(1 - fell_behind / at_risk) OVER (PARTITION BY NAME_CONTRACT_TYPE ORDER BY month) AS survival FROM r
"""

HISTORY_AT_DECISION_SQL = f"""
WITH p AS ({_PAYMENTS}),
a AS (SELECT SK_ID_PREV, SK_ID_CURR, DAYS_DECISION AS d, NAME_CONTRACT_STATUS AS status FROM previous_application),
e AS (
  SELECT a.SK_ID_PREV, count(*) AS n, count(*) FILTER (WHERE b.status = 'Refused') AS refused
  FROM a JOIN a b ON b.SK_ID_CURR = a.SK_ID_CURR AND b.d < a.d GROUP BY a.SK_ID_PREV
),
y AS (
  SELECT a.SK_ID_PREV, count(*) AS n, count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT) AS late, sum(AMT_PAYMENT) AS amount
  FROM a JOIN p ON p.SK_ID_CURR = a.SK_ID_CURR AND DAYS_ENTRY_PAYMENT < d GROUP BY a.SK_ID_PREV
),
i AS (
  SELECT SK_ID_CURR, DAYS_INSTALMENT, min(DAYS_ENTRY_PAYMENT) AS paid
  FROM p GROUP BY SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT
),
o AS (
  SELECT a.SK_ID_PREV, count(*) AS n FROM a JOIN i ON i.SK_ID_CURR = a.SK_ID_CURR AND DAYS_INSTALMENT < d
  WHERE paid IS NULL OR paid >= d GROUP BY a.SK_ID_PREV
)
SELECT a.SK_ID_PREV, SK_ID_CURR, coalesce(e.n, 0) AS earlier_applications, coalesce(refused, 0) AS earlier_refused, coalesce(y.n, 0) AS payments,
  coalesce(late, 0) AS late_payments, coalesce(amount, 0) AS amount_paid, coalesce(o.n, 0) AS overdue_instalments
FROM a LEFT JOIN e USING (SK_ID_PREV) LEFT JOIN y USING (SK_ID_PREV) LEFT JOIN o USING (SK_ID_PREV)
"""

PEAK_OPEN_CREDIT_SQL = """
WITH l AS (
  SELECT SK_ID_CURR, DAYS_CREDIT AS s,
    coalesce(CASE WHEN NOT isnan(DAYS_ENDDATE_FACT::DOUBLE) THEN DAYS_ENDDATE_FACT END, CASE WHEN CREDIT_ACTIVE = 'Closed' THEN DAYS_CREDIT_UPDATE END, 1) AS e,
    greatest(coalesce(CASE WHEN NOT isnan(AMT_CREDIT_SUM) THEN AMT_CREDIT_SUM END, 0), 0) AS amount
  FROM bureau
),
d AS (
  SELECT a.SK_ID_CURR, a.s AS day, count(*) AS n, sum(b.amount) AS amount
  FROM (SELECT DISTINCT SK_ID_CURR, s FROM l WHERE s <= 0) a JOIN l b ON b.SK_ID_CURR = a.SK_ID_CURR AND b.s <= a.s AND b.e > a.s GROUP BY ALL
),
k AS (SELECT SK_ID_CURR, max(n) AS peak_loans, arg_min(day, (-n, day)) AS peak_day, max(amount) AS peak_amount FROM d GROUP BY SK_ID_CURR),
c AS (SELECT SK_ID_CURR, count(*) AS loans, count(*) FILTER (WHERE s <= 0 AND e > 0) AS open_now FROM l GROUP BY SK_ID_CURR)
SELECT SK_ID_CURR, loans, open_now, coalesce(peak_loans, 0) AS peak_loans, peak_day, coalesce(peak_amount, 0) AS peak_amount
FROM c LEFT JOIN k USING (SK_ID_CURR)
"""
