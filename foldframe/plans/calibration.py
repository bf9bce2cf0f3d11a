"""Default rates that loans can be priced by, and how well they fit each group of applicants.

The default model is fitted on rebalanced rows, so its scores rank applicants but overstate the risk.
A rising step function, fitted to all labelled applicants, turns a score into the share of defaults
seen around it.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldframe.ml.models import QUICK_SETTINGS, BoostingSettings, fingerprint
from foldframe.operators.metrics import grouped_auc
from foldframe.plans.applicants import KEY, LABEL
from foldframe.plans.model import model_data, score_unlabeled
from foldframe.plans.validation import FOLDS, cross_validated_scores
from foldframe.session import materialize, work_path
from foldframe.sources.files import is_complete, mark_complete
from foldframe.sources.tables import read_table


def fit_calibration(scores: DataFrame, path: str) -> IsotonicRegressionModel:
    """The rising function of ``probability`` with the least squared error from ``LABEL``, saved at ``path``.

    Between two scores that it was fitted on, it runs straight; beyond them, it stays level.
    """
    if not is_complete(scores.sparkSession, path):
        rows = scores.select(F.col("probability"), F.col(LABEL).cast("double").alias("label"))
        IsotonicRegression(featuresCol="probability", labelCol="label").fit(rows).write().overwrite().save(path)
        mark_complete(scores.sparkSession, path)
    return IsotonicRegressionModel.load(path)


def calibrated(model: IsotonicRegressionModel, scores: DataFrame) -> DataFrame:
    """``scores`` with the ``default_rate`` that belongs to each ``probability``."""
    return model.setFeaturesCol("probability").setPredictionCol("default_rate").transform(scores)


def calibrated_default_rates(spark: SparkSession, root: str, settings: BoostingSettings = QUICK_SETTINGS) -> DataFrame:
    """Score and realistic default rate of every applicant; labelled ones are scored by models that never saw them."""
    labelled = cross_validated_scores(spark, root, settings).select(KEY, LABEL, "probability")
    path = work_path(spark, "models", "calibration", fingerprint(model_data(spark, root).source, asdict(settings), FOLDS))
    unlabelled = score_unlabeled(spark, root, settings).select(KEY, F.lit(None).cast("bigint").alias(LABEL), "probability")
    return calibrated(fit_calibration(labelled, path), labelled.unionByName(unlabelled))


def quality_by_group(applicants: DataFrame, rates: DataFrame) -> DataFrame:
    """Defaults, expected defaults and AUC per value of each text column of ``applicants``.

    ``rates`` has ``KEY``, ``LABEL``, ``probability`` and ``default_rate``. A null is a value of its own.
    """
    text = [f.name for f in applicants.schema.fields if f.dataType.typeName() == "string"]
    levels = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("level")) for name in text])
    rows = applicants.select(KEY, F.inline(levels)).join(rates, KEY)
    group = ["column_name", "level"]
    rows = materialize(rows.select(*group, LABEL, "probability", "default_rate"))
    totals = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("applicants"), F.count_if(F.col(LABEL) == 1).alias("defaults"), F.sum("default_rate").alias("expected_defaults"))
    aucs = grouped_auc(rows, LABEL, "probability", group).select(F.col("column_name").alias("name"), F.col("level").alias("value"), "roc_auc")
    same = (F.col("column_name") == F.col("name")) & F.col("level").eqNullSafe(F.col("value"))
    return totals.join(aucs, same, "left").select(*group, "applicants", "defaults", "expected_defaults", "roc_auc")


def model_quality_by_group(spark: SparkSession, root: str, settings: BoostingSettings = QUICK_SETTINGS) -> DataFrame:
    """For which groups of labelled applicants the default model ranks poorly or misjudges the risk."""
    rates = calibrated_default_rates(spark, root, settings).where(F.col(LABEL).isNotNull())
    return quality_by_group(read_table(spark, root, "application_train"), rates)
