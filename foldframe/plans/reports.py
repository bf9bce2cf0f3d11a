"""Quality reports of a fixed risk rule, written as metrics tables.

The second external score is a strong single predictor of default; these jobs measure it the way
the trained model is measured, so the two can be compared row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldframe.operators.metrics import auc_table, classification_report, roc_auc, with_auc
from foldframe.plans.applicants import LABEL
from foldframe.session import work_path
from foldframe.sources.tables import read_table


def _scored(spark: SparkSession, root: str) -> DataFrame:
    train = read_table(spark, root, "application_train")
    return train.where(F.col("EXT_SOURCE_2").isNotNull()).select(
        LABEL,
        (1 - F.col("EXT_SOURCE_2")).alias("score"),
        (F.col("EXT_SOURCE_2") < 0.5).cast("bigint").alias("prediction"),
    )


def ext_source_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of 1 - EXT_SOURCE_2 against the default label."""
    return auc_table(spark, _scored(spark, root), LABEL, "score")


def write_metrics(report: DataFrame, path: str) -> DataFrame:
    """Write a metrics table (replacing any earlier run) and return it as read back."""
    report.coalesce(1).write.parquet(path)
    return report.sparkSession.read.parquet(path)


def ext_source_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Classification report and AUC of the rule 'default when EXT_SOURCE_2 < 0.5', as a table."""
    scored = _scored(spark, root)
    report = with_auc(spark, classification_report(scored, LABEL, "prediction"), roc_auc(scored, LABEL, "score"))
    return write_metrics(report, path or work_path(spark, "reports", "ext_source_report", unique=True))
