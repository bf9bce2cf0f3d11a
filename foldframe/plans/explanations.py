"""What drives the default model: reasons for single applicants, and how much each feature tells by itself."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldframe.functions.aggregates import BOOL
from foldframe.functions.sqltext import ident, select_sql
from foldframe.ml.models import QUICK_SETTINGS, BoostingSettings, fit_or_load
from foldframe.ml.reasons import top_reasons
from foldframe.operators.frame import Frame
from foldframe.plans.applicants import KEY, LABEL
from foldframe.plans.features import feature_frame
from foldframe.plans.model import model_data
from foldframe.session import materialize

GROUPS = 10
#: Digits in which two numbers must agree to be the same but for rounding errors.
DIGITS = 12


def score_reasons(spark: SparkSession, root: str, settings: BoostingSettings = QUICK_SETTINGS) -> DataFrame:
    """Per unlabelled applicant, the up to five features that raised the predicted default risk most."""
    data = model_data(spark, root)
    model = fit_or_load(data, "boosted_trees", settings)
    scored = model.transform(data.unlabelled).select(KEY, "features", vector_to_array("probability")[1].alias("probability"))
    return top_reasons(scored, model.stages[-1], data.feature_names, KEY)


def information_values(frame: Frame, label: str = LABEL) -> DataFrame:
    """``feature`` and ``information_value`` of every feature but the label, over the labelled rows.

    Numbers are put into ten groups by rank, equal ones together; flags are groups as they are. All
    features are counted at once: equal values of a feature are combined first, and running totals over
    range partitions rank the rest, so no task holds a whole feature.
    """
    features = [f for f in frame.features if f.name != label]
    target = frame.feature(label).sql
    cells = ", ".join(f"named_struct('i', {i}, 'v', CAST({f.sql} AS DOUBLE))" for i, f in enumerate(features))
    rows = frame.df.where(f"{target} IS NOT NULL")
    total, bad = rows.agg(F.count(F.lit(1)), F.count_if(F.expr(f"{target} = 1"))).first()
    values = select_sql(rows, [f"{target} = 1 AS bad", f"inline(array({cells}))"]).where("v IS NOT NULL")
    scale = f"pow(10, {DIGITS - 1} - floor(log10(abs(v))))"
    counts = values.withColumn("v", F.expr(f"CASE WHEN v = 0 THEN 0D ELSE coalesce(round(v * {scale}) / {scale}, v) END")).groupBy("i", "v").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("d"))
    placed = materialize(counts.repartitionByRange("i", "v").withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("i").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("i", "part").agg(F.sum("n").alias("held")).select("i", "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("i", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = placed.withColumn("inside", F.sum("n").over(inside)).join(starts, ["i", "part"])
    flags = spark_list(frame, [(i, f.name, f.kind == BOOL) for i, f in enumerate(features)])
    ranked = upto.join(F.broadcast(flags), "i")  # one row per feature
    group = F.when(F.col("is_flag"), F.col("v").cast("bigint")).otherwise(F.expr(f"((before + inside) * {GROUPS} + {total - 1}) DIV {max(total, 1)}"))
    groups = ranked.groupBy("i", group.alias("group")).agg(F.sum("n").alias("n"), F.sum("d").alias("d"))
    k = F.count(F.lit(1)).over(Window.partitionBy("i"))
    p = (F.col("d") + 0.5) / (F.lit(bad) + 0.5 * k)
    q = (F.col("n") - F.col("d") + 0.5) / (F.lit(total - bad) + 0.5 * k)
    sums = groups.withColumn("part", (p - q) * F.log(p / q)).groupBy("i").agg(F.sum("part").alias("information_value"))
    return flags.join(sums, "i", "left").select("feature", F.coalesce("information_value", F.lit(0.0)).alias("information_value"))


def spark_list(frame: Frame, features: list[tuple[int, str, bool]]) -> DataFrame:
    return frame.df.sparkSession.createDataFrame(features, "i int, feature string, is_flag boolean")


def feature_information_value(spark: SparkSession, root: str) -> DataFrame:
    """How well each model feature alone separates defaulters from other labelled applicants."""
    return information_values(feature_frame(spark, root))
