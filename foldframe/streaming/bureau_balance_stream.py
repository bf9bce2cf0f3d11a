"""Per-credit monthly status summaries kept current while bureau months arrive as a stream.

The stream keeps one aggregation row per (credit, status value): months with that status and
their month range. That state is bounded by the number of distinct statuses per credit, however
long a credit's history grows. The wide per-credit view (month range, month count, and
``STATUS_<v>_ANY``/``_SUM`` for every status seen so far) is derived when the summary is read, so
a status first seen late simply adds its two columns, false and 0 for credits without it.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldframe.functions.naming import dummy_names
from foldframe.functions.sqltext import ident, select_sql, string_literal
from foldframe.session import work_path
from foldframe.sources.tables import schema_of
from foldframe.streaming.summaries import latest_rows, run_stream, stream_source

CREDIT = "SK_ID_BUREAU"


def per_status(months: DataFrame) -> DataFrame:
    return months.groupBy(CREDIT, "STATUS").agg(
        F.count(F.lit(1)).alias("months"),
        F.min("MONTHS_BALANCE").alias("first_month"),
        F.max("MONTHS_BALANCE").alias("last_month"),
    )


def run(spark: SparkSession, source: str, summary_path: str, checkpoint: str,
        max_files_per_trigger: int | None = None) -> None:
    run_stream(spark, source, schema_of("bureau_balance"), per_status, [CREDIT, "STATUS"], summary_path,
               checkpoint, max_files_per_trigger)


def read_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """One row per credit, in the layout of the batch per-credit status summary."""
    long = latest_rows(spark, summary_path, [CREDIT, "STATUS"])
    statuses = sorted(r["STATUS"] for r in long.select("STATUS").where("STATUS IS NOT NULL").distinct().collect())
    exprs = [ident(CREDIT), "min(first_month) AS MONTHS_BALANCE_MIN", "max(last_month) AS MONTHS_BALANCE_MAX",
             "CAST(sum(months) AS BIGINT) AS MONTHS_BALANCE_SIZE"]
    for value, name in dummy_names("STATUS", statuses).items():
        cond = "STATUS IS NULL" if value is None else f"STATUS <=> {string_literal(value)}"
        exprs.append(f"coalesce(bool_or({cond}), false) AS {ident(name + '_ANY')}")
        exprs.append(f"CAST(coalesce(sum(CASE WHEN {cond} THEN months END), 0) AS BIGINT) AS {ident(name + '_SUM')}")
    return select_sql(long, exprs, group_by=[ident(CREDIT)])


def bureau_balance_stream_features(spark: SparkSession, root: str) -> DataFrame:
    """Stream the bureau months of ``root`` into a summary table and read it back.

    The table and the progress belong to ``root``: called again, the job takes in only new files.
    """
    base = work_path(spark, "streams", "bureau_balance", sha256(root.encode()).hexdigest()[:16])
    run(spark, stream_source(root, "bureau_balance"), f"{base}/summary", f"{base}/checkpoint")
    return read_summary(spark, f"{base}/summary")
