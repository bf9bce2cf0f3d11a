"""Exact per-group medians that stay distributed however many rows a group has.

Spark's exact ``median`` keeps every value of a group in one aggregation buffer, and one applicant
may own a third of all earlier applications. Here no group is ever gathered:

1. Count each (key, column, value), combined map-side, so a value repeated very often costs one row.
2. Range-partition the counts by (key, column, value) and write them once. A large group then covers
   many partitions, each holding one stretch of its values.
3. Add up the counts per group and partition. Running totals over these few numbers tell which
   partitions hold the middle ranks; only their stretches are ranked value by value.

The result equals ``median``: the mean of the two middle values for an even count, NULL for a group
without values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldframe.functions.sqltext import ident, select_sql
from foldframe.session import materialize


def exact_medians(rows: DataFrame, key: str, medians: list[tuple[str, str]]) -> DataFrame:
    """One row per key with any value: the median of each (alias, SQL value expression)."""
    packed = ", ".join(f"named_struct('i', {i}, 'v', CAST({e} AS DOUBLE))" for i, (_, e) in enumerate(medians))
    values = select_sql(rows, [ident(key), f"inline(array({packed}))"]).where("v IS NOT NULL")
    counts = values.groupBy(key, "i", "v").agg(F.count(F.lit(1)).alias("m"))
    placed = materialize(counts.repartitionByRange(key, "i", "v").withColumn("part", F.spark_partition_id()))

    group = Window.partitionBy(key, "i")
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = placed.groupBy(key, "i", "part").agg(F.sum("m").alias("n")).select(
        key, "i", "part", "n",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(group).alias("total"),
    ).selectExpr(ident(key), "i", "part", "n", "before", "(total + 1) DIV 2 AS lower", "total DIV 2 + 1 AS upper")
    middle = stretches.where("before < upper AND before + n >= lower").drop("n")

    running = Window.partitionBy(key, "i", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = placed.join(middle, [key, "i", "part"]).withColumn("last", F.col("before") + F.sum("m").over(running))
    # Each of the two middle ranks gives half of its value; for an odd count they are the same rank.
    halves = ranked.selectExpr(
        ident(key), "i", "v / 2 AS half",
        "CAST(lower > last - m AND lower <= last AS INT) + CAST(upper > last - m AND upper <= last AS INT) AS hits",
    ).where("hits > 0")
    pivot = [f"sum(CASE WHEN i = {i} THEN half * hits END) AS {ident(a)}" for i, (a, _) in enumerate(medians)]
    return select_sql(halves, [ident(key)] + pivot, group_by=[ident(key)])


def aggregate_with_medians(df: DataFrame, key: str, aggs: list[str], medians: list[tuple[str, str]]) -> DataFrame:
    """``GROUP BY key`` with the SQL aggregates ``aggs`` and exact medians.

    ``aggs`` are aliased SQL aggregate expressions; ``medians`` are (alias, SQL value expression)
    pairs. Rows with a NULL key must be removed by the caller. With medians, ``df`` is written
    once first, since two aggregations read it.
    """
    k = ident(key)
    if not medians:
        return select_sql(df, [k] + aggs, group_by=[k])
    rows = materialize(df)
    return select_sql(rows, [k] + aggs, group_by=[k]).join(exact_medians(rows, key, medians), key, "left")
