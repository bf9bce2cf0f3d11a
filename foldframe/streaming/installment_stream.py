"""Per-loan instalment payment summaries upserted as payments stream in.

The streaming aggregation is keyed by loan. Means are kept as sums and counts by Spark's state,
and the distinct-version count stays exact through the set of versions each loan has shown
(a handful per loan). Each micro-batch upserts the updated loans' absolute summaries.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldframe.session import work_path
from foldframe.sources.tables import schema_of
from foldframe.streaming.summaries import latest_rows, run_stream, stream_source

LOAN = "SK_ID_PREV"


def per_loan(payments: DataFrame) -> DataFrame:
    return payments.where(F.col(LOAN).isNotNull()).groupBy(LOAN).agg(
        F.size(F.collect_set("NUM_INSTALMENT_VERSION")).cast("bigint").alias("NUM_INSTALMENT_VERSION_NUNIQUE"),
        F.max("NUM_INSTALMENT_NUMBER").alias("NUM_INSTALMENT_NUMBER_MAX"),
        F.min("NUM_INSTALMENT_NUMBER").alias("NUM_INSTALMENT_NUMBER_MIN"),
        F.min("DAYS_INSTALMENT").alias("DAYS_INSTALMENT_MIN"),
        F.max("DAYS_INSTALMENT").alias("DAYS_INSTALMENT_MAX"),
        F.avg("DAYS_INSTALMENT").alias("DAYS_INSTALMENT_MEAN"),
        F.min("DAYS_ENTRY_PAYMENT").alias("DAYS_ENTRY_PAYMENT_MIN"),
        F.max("DAYS_ENTRY_PAYMENT").alias("DAYS_ENTRY_PAYMENT_MAX"),
        F.avg("DAYS_ENTRY_PAYMENT").alias("DAYS_ENTRY_PAYMENT_MEAN"),
        F.coalesce(F.sum("AMT_INSTALMENT"), F.lit(0.0)).alias("AMT_INSTALMENT_SUM"),
        F.avg("AMT_INSTALMENT").alias("AMT_INSTALMENT_MEAN"),
        F.avg("AMT_PAYMENT").alias("AMT_PAYMENT_MEAN"),
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("AMT_PAYMENT_SUM"),
    )


def without_nan(payments: DataFrame) -> DataFrame:
    return payments.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double"))
                                 for c in ("AMT_INSTALMENT", "AMT_PAYMENT")})


def run(spark: SparkSession, source: str, summary_path: str, checkpoint: str,
        max_files_per_trigger: int | None = None) -> None:
    run_stream(spark, source, schema_of("installments_payments"), lambda df: per_loan(without_nan(df)),
               [LOAN], summary_path, checkpoint, max_files_per_trigger)


def read_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    return latest_rows(spark, summary_path, [LOAN])


def installment_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the payments of ``root`` into a per-loan summary table and read it back.

    The table and the progress belong to ``root``: called again, the job takes in only new files.
    """
    base = work_path(spark, "streams", "installments", sha256(root.encode()).hexdigest()[:16])
    run(spark, stream_source(root, "installments_payments"), f"{base}/summary", f"{base}/checkpoint")
    return read_summary(spark, f"{base}/summary")
