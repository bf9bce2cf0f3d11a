"""Data-quality and volume jobs over the eight credit tables.

These answer the questions a feature run silently skips over: how much history each applicant
has, which history rows point at nothing, and which category values the encoders will learn.
Every job aggregates map-side before it shuffles; the hot applicant only adds partial counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldframe.functions.sqltext import ident, select_sql, string_literal
from foldframe.plans.applicants import KEY, LABEL, numeric_columns, stacked_applicants
from foldframe.sources.tables import TABLES, read_table

LOAN = "SK_ID_PREV"
CREDIT = "SK_ID_BUREAU"


def applicant_history_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per stacked applicant: bureau credits and months, earlier loans, and their history rows."""
    bureau = read_table(spark, root, "bureau").select(CREDIT, KEY).where(F.col(KEY).isNotNull())
    months = read_table(spark, root, "bureau_balance").groupBy(CREDIT).agg(F.count(F.lit(1)).alias("m"))
    per_bureau = (
        bureau.join(months, CREDIT, "left")
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("bureau_credits"), F.sum("m").alias("bureau_months"))
    )
    # The three loan histories are counted in one shuffle: tag each row with its source, union, and
    # count per loan with conditional counts.
    sources = {"pos_months": "pos_cash_balance", "instalment_payments": "installments_payments",
               "card_months": "credit_card_balance"}
    tagged = reduce(DataFrame.unionAll, [
        read_table(spark, root, table).select(LOAN, F.lit(name).alias("src")) for name, table in sources.items()
    ])
    per_loan_counts = tagged.where(F.col(LOAN).isNotNull()).groupBy(LOAN).agg(
        *[F.count_if(F.col("src") == name).alias(name) for name in sources]
    )
    loans = read_table(spark, root, "previous_application").select(LOAN, KEY)
    per_loan = (
        loans.join(per_loan_counts, LOAN, "left")
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("previous_applications"), *[F.sum(n).alias(n) for n in sources])
    )
    out = stacked_applicants(spark, root).select(KEY).join(per_bureau, KEY, "left").join(per_loan, KEY, "left")
    counts = ["bureau_credits", "bureau_months", "previous_applications", *sources]
    return out.select(KEY, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def _link(child: DataFrame, child_table: str, column: str, parent_keys: DataFrame) -> DataFrame:
    counts = child.groupBy(F.col(column).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias("k")).distinct().withColumn("p", F.lit(True))
    joined = counts.join(parents, "k", "left")
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("null_key_rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNotNull() & F.col("p").isNull(), F.col("n"))), F.lit(0)).alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col("p"), F.col("n"))), F.lit(0)).alias("linked_rows"),
    ).select(F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"), "*")


def orphan_history_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per parent link: child rows with NULL keys, rows pointing at no parent, and linked rows."""
    t = {name: read_table(spark, root, name) for name in TABLES}
    applicants = stacked_applicants(spark, root).select(KEY)
    links = [
        _link(t["bureau"], "bureau", KEY, applicants),
        _link(t["previous_application"], "previous_application", KEY, applicants),
        _link(t["bureau_balance"], "bureau_balance", CREDIT, t["bureau"].select(CREDIT)),
        _link(t["pos_cash_balance"], "pos_cash_balance", LOAN, t["previous_application"].select(LOAN)),
        _link(t["installments_payments"], "installments_payments", LOAN, t["previous_application"].select(LOAN)),
        _link(t["credit_card_balance"], "credit_card_balance", LOAN, t["previous_application"].select(LOAN)),
    ]
    return reduce(DataFrame.unionAll, links)


def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Every observed value of every text column of the eight tables, with its row count."""
    parts = []
    for name in TABLES:
        df = read_table(spark, root, name)
        text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        if not text:
            continue
        long = df.select(*text).unpivot([], text, "column_name", "level")
        parts.append(
            long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "column_name", "level", "rows")
        )
    return reduce(DataFrame.unionAll, parts)


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per numeric applicant column: mean and null share among labelled and unlabelled applicants.

    A column whose mean or null share differs between the two parts is encoded, imputed or
    collected differently for the applicants to be scored than for those the model learns from.
    ``mean_gap_sd`` is the unlabelled mean minus the labelled mean, in standard deviations of the
    column over all applicants (NULL when either mean or the deviation is missing or zero). All
    columns are measured in one pass of global aggregates, then unpivoted to one row per column.
    """
    stacked = stacked_applicants(spark, root)
    labelled = f"{ident(LABEL)} IS NOT NULL"
    stats = []
    for c in numeric_columns(stacked, exclude=(KEY, LABEL)):
        x = f"CAST({ident(c)} AS DOUBLE)"
        mean_l = f"avg(CASE WHEN {labelled} THEN {x} END)"
        mean_u = f"avg(CASE WHEN NOT ({labelled}) THEN {x} END)"
        stats.append(
            f"named_struct('column_name', {string_literal(c)}, 'labelled_mean', {mean_l}, "
            f"'unlabelled_mean', {mean_u}, "
            f"'labelled_null_share', avg(CASE WHEN {labelled} THEN CAST({x} IS NULL AS DOUBLE) END), "
            f"'unlabelled_null_share', avg(CASE WHEN NOT ({labelled}) THEN CAST({x} IS NULL AS DOUBLE) END), "
            f"'mean_gap_sd', try_divide({mean_u} - {mean_l}, nullif(stddev_samp({x}), 0D)))"
        )
    return select_sql(stacked, [f"inline(array({', '.join(stats)}))"])
