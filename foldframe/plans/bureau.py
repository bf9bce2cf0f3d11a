"""Bureau jobs: monthly status summaries per credit, rolled up to one row per applicant.

The roll-up is two-level on purpose: months are summarised per credit first, attached to the
credit, and summarised again per applicant, so ``MONTHS_BALANCE_SIZE_SIZE`` counts an applicant's
credits and second-level means are means of per-credit values. Both levels aggregate map-side
before their shuffle, so an applicant with an outsized history costs no extra memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldframe.operators.aggregate import Rule, aggregate_by_rules, aggregate_by_spec, contains, contains_any, named
from foldframe.operators.encode import fit_vocabulary, one_hot
from foldframe.operators.frame import Frame
from foldframe.operators.impute import expand_nullable_flags, fill_with_means
from foldframe.operators.joins import left_join
from foldframe.plans.applicants import KEY, stacked_applicants
from foldframe.session import case_sensitive, materialize
from foldframe.sources.tables import read_table

CREDIT = "SK_ID_BUREAU"


def bureau_balance_frame(bureau_balance: DataFrame) -> Frame:
    """Per credit: month range and count, and per status value whether and how often it occurs."""
    encoded = one_hot(Frame.of(bureau_balance, CREDIT))
    spec = {"MONTHS_BALANCE": ["min", "max", "size"]}
    for f in encoded.features:
        if f.origin == "dummy":
            spec[f.name] = ["any", "sum"]
    return aggregate_by_spec(encoded, CREDIT, spec)


def bureau_balance_features(spark: SparkSession, root: str) -> DataFrame:
    return bureau_balance_frame(read_table(spark, root, "bureau_balance")).to_df()


# Which functions each bureau column gets at the applicant level; the first matching rule wins.
BUREAU_RULES = [
    Rule(contains("STATUS", "ANY"), ("any",)),
    Rule(contains("STATUS", "SUM"), ("sum",)),
    Rule(contains("STATUS"), ()),
    Rule(named("DAYS_CREDIT", "DAYS_CREDIT_ENDDATE", "AMT_CREDIT_SUM_LIMIT"), ("mean",)),
    Rule(named("CREDIT_DAY_OVERDUE", "CNT_CREDIT_PROLONG"), ("sum",)),
    Rule(contains_any("CREDIT_TYPE_", "CREDIT_CURRENCY_", "CREDIT_ACTIVE_"), ("any", "sum")),
    Rule(named("AMT_CREDIT_MAX_OVERDUE", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_OVERDUE",
               "AMT_ANNUITY"), ("sum", "mean")),
    Rule(named("MONTHS_BALANCE_MIN"), ("min",)),
    Rule(named("MONTHS_BALANCE_MAX"), ("max",)),
    Rule(named("MONTHS_BALANCE_SIZE"), ("size",)),
]


def bureau_frame(bureau: DataFrame, bureau_balance: DataFrame) -> Frame:
    """One row per applicant in bureau: encoded credits plus their monthly summaries, rolled up."""
    credits = one_hot(Frame.of(bureau, CREDIT))
    months = bureau_balance_frame(bureau_balance)
    joined = left_join(credits, months, CREDIT, "_BB", origin="joined")
    # Re-key the credit rows by applicant: the credit id is dropped, the applicant id becomes the key.
    return aggregate_by_rules(joined.rekey(KEY), KEY, BUREAU_RULES)


def bureau_features(spark: SparkSession, root: str) -> DataFrame:
    spark = case_sensitive(spark)
    return bureau_frame(read_table(spark, root, "bureau"), read_table(spark, root, "bureau_balance")).to_df()


# Monthly statuses that are days-past-due bands: 0 (none), 1 (1-30 days), 2 (31-60), 3 (61-90),
# 4 (91-120) and 5 (over 120 days, or sold or written off). C (closed) and X (unknown) are not bands.
DPD_BANDS = ["0", "1", "2", "3", "4", "5"]
OVERDUE_BANDS = ["1", "2", "3", "4", "5"]


def bureau_balance_recent_status(spark: SparkSession, root: str) -> DataFrame:
    """Per credit: its latest month and status there, worst overdue band and how recent overdue was.

    ``OVERDUE_MONTHS`` counts distinct months in an overdue band (repeated rows are copies of one
    month); ``MONTHS_SINCE_OVERDUE`` is the latest month minus the last overdue month, NULL when the
    credit was never overdue. The status vocabulary (a handful of codes)
    is learned first, so the latest status travels as ``month x codes + code`` inside a plain
    ``max``: every column is a fixed-width hash aggregate, combined map-side, and a credit with
    a very long history costs no more than any other.
    """
    bb = read_table(spark, root, "bureau_balance")
    levels = fit_vocabulary(bb, ["STATUS"]).levels["STATUS"]
    month, status = F.col("MONTHS_BALANCE"), F.col("STATUS")
    # Code 0 is a NULL status; known levels are 1..n in sorted order.
    code = F.coalesce(F.array_position(F.array(*[F.lit(v) for v in levels]), status), F.lit(0)) if levels \
        else F.lit(0).cast("bigint")
    codes = len(levels) + 1
    overdue = status.isin(OVERDUE_BANDS)
    per_credit = bb.groupBy(CREDIT).agg(
        F.max(month).alias("LATEST_MONTH"),
        F.max(month * codes + code).alias("latest"),
        F.max(F.when(status.isin(DPD_BANDS), status.cast("bigint"))).alias("WORST_BAND"),
        F.count_distinct(F.when(overdue, month)).alias("OVERDUE_MONTHS"),
        F.max(F.when(overdue, month)).alias("last_overdue"),
    )
    latest_code = F.pmod(F.col("latest"), F.lit(codes))
    latest_status = F.when(latest_code > 0, F.element_at(F.array(*[F.lit(v) for v in levels]), latest_code.cast("int"))) \
        if levels else F.lit(None).cast("string")
    return per_credit.select(
        CREDIT, "LATEST_MONTH", latest_status.alias("LATEST_STATUS"), "WORST_BAND", "OVERDUE_MONTHS",
        (F.col("LATEST_MONTH") - F.col("last_overdue")).alias("MONTHS_SINCE_OVERDUE"),
    )


def bureau_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Months per credit and status value, a NULL status being a value of its own."""
    bb = read_table(spark, root, "bureau_balance")
    return bb.groupBy(CREDIT, "STATUS").agg(F.count(F.lit(1)).alias("months"))


def bureau_debt_load(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant with bureau credits: how much of the still-active credit is owed.

    Active means ``CREDIT_ACTIVE`` is exactly ``Active``. Sums over no values are 0; the ratio of
    active debt to active credit is NULL when the active credit total is 0. One map-side
    aggregation per applicant, so an applicant with very many credits adds only partial rows.
    """
    bureau = read_table(spark, root, "bureau").where(F.col(KEY).isNotNull())
    active = F.col("CREDIT_ACTIVE") == "Active"

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0.0))

    per_applicant = bureau.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("CREDITS"),
        F.count_if(active).alias("ACTIVE_CREDITS"),
        total(F.when(active, F.col("AMT_CREDIT_SUM_DEBT"))).alias("ACTIVE_DEBT_SUM"),
        total(F.when(active, F.col("AMT_CREDIT_SUM"))).alias("ACTIVE_CREDIT_SUM"),
        total(F.col("AMT_CREDIT_SUM_OVERDUE")).alias("OVERDUE_SUM"),
    )
    return per_applicant.withColumn("DEBT_TO_CREDIT", F.try_divide("ACTIVE_DEBT_SUM", "ACTIVE_CREDIT_SUM"))


def bureau_count_join(spark: SparkSession, root: str) -> DataFrame:
    """Applicants with their bureau credit count and credit total; no bureau history stays NULL."""
    bureau = read_table(spark, root, "bureau").where(F.col(KEY).isNotNull())
    per_applicant = bureau.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("BUREAU_ROWS"),
        F.coalesce(F.sum("AMT_CREDIT_SUM"), F.lit(0.0)).alias("AMT_CREDIT_SUM_SUM"),
    )
    applicants = stacked_applicants(spark, root).select(KEY)
    return applicants.join(per_applicant, KEY, "left")


def active_flag_frame(spark: SparkSession, root: str) -> Frame:
    """Per stacked applicant: does some bureau credit have status exactly 'Active' (NULL: no credits)."""
    bureau = read_table(spark, root, "bureau").select(
        KEY, F.col("CREDIT_ACTIVE").eqNullSafe("Active").alias("CREDIT_ACTIVE_Active"))
    per_applicant = aggregate_by_spec(Frame.of(bureau, KEY), KEY, {"CREDIT_ACTIVE_Active": ["any"]})
    applicants = Frame.of(stacked_applicants(spark, root).select(KEY), KEY)
    return left_join(applicants, per_applicant, KEY, "_bureau", origin="joined")


def encode_nullable_flags(spark: SparkSession, root: str) -> DataFrame:
    """Expand the joined 'Active' flag into False, True, Missing and nan indicators."""
    joined = active_flag_frame(spark, root)
    return expand_nullable_flags(joined, ["CREDIT_ACTIVE_Active_ANY"]).to_df()


IMPUTED_BUREAU_COLUMNS = [
    "MONTHS_BALANCE_MIN_MIN", "MONTHS_BALANCE_SIZE_SIZE", "STATUS_nan_SUM_SUM", "AMT_CREDIT_SUM_SUM",
    "AMT_CREDIT_SUM_MEAN", "DAYS_CREDIT_MEAN",
]


def joined_bureau_features_imputed(spark: SparkSession, root: str) -> DataFrame:
    """Bureau features on every applicant, gaps filled with all-applicant means, status flag expanded."""
    bureau = bureau_frame(read_table(spark, root, "bureau"), read_table(spark, root, "bureau_balance"))
    applicants = Frame.of(stacked_applicants(spark, root).select(KEY), KEY)
    joined = left_join(applicants, bureau, KEY, "_bureau", origin="joined")
    joined = joined.select(IMPUTED_BUREAU_COLUMNS + ["STATUS_nan_ANY_ANY"])
    # Written once: the means and the filled table both read it.
    joined = Frame(materialize(joined.df), joined.keys, joined.features)
    filled = fill_with_means(joined, IMPUTED_BUREAU_COLUMNS)
    return expand_nullable_flags(filled, ["STATUS_nan_ANY_ANY"]).to_df()


def one_hot_bureau(spark: SparkSession, root: str) -> DataFrame:
    """Bureau rows with each text column replaced by one boolean per value plus ``_nan``."""
    spark = case_sensitive(spark)
    return one_hot(Frame.of(read_table(spark, root, "bureau"), CREDIT)).to_df()


def one_hot_no_null_bureau(spark: SparkSession, root: str) -> DataFrame:
    """Bureau rows one-hot encoded without null indicators: a NULL is false in every dummy."""
    spark = case_sensitive(spark)
    return one_hot(Frame.of(read_table(spark, root, "bureau"), CREDIT), with_nan=False).to_df()


def delinquency_roll_rates(spark: SparkSession, root: str) -> DataFrame:
    """How credits move between payment statuses from one month to the next.

    One row per pair of statuses that occurs, a missing status being one of its own: ``moves`` counts
    pairs of adjacent months of a credit, ``share`` is their part of all moves from that status. A
    credit's copied months count once, and a gap between months is no move.
    """
    months = read_table(spark, root, "bureau_balance").dropDuplicates([CREDIT, "MONTHS_BALANCE"])
    in_time = Window.partitionBy(CREDIT).orderBy("MONTHS_BALANCE")
    later = months.select(
        F.col("STATUS").alias("from_status"),
        F.lead("STATUS").over(in_time).alias("to_status"),
        (F.lead("MONTHS_BALANCE").over(in_time) - F.col("MONTHS_BALANCE")).alias("gap"),
    )
    moves = later.where("gap = 1").groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("moves"))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_status")))
