"""Written intermediate tables and global running totals, shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldframe.session import work_path

#: Low bits of ``monotonically_increasing_id``: the row's place in its partition.
PLACE_BITS = 33


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage and fixes the rows: whatever is derived from the result sees the same
    rows in the same order, also when executors are lost.
    """
    path = work_path(df.sparkSession, "llm", name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_order(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order`` and written, with the row's place in ``at``.

    Equal rows are told apart by their place in the input, so a value shared by a third of all
    rows is still spread over many partitions.
    """
    keys = [*order, F.col("tie")]
    ranged = df.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys)
    return saved(ranged.sortWithinPartitions(*keys).drop("tie").withColumn("at", F.monotonically_increasing_id()), name)


def running_totals(placed: DataFrame, size: str) -> DataFrame:
    """Add ``row_before`` and ``size_before``: rows and sizes ahead of each row in the global order.

    ``placed`` comes from :func:`in_order`. Totals per partition give each partition its start;
    running sums inside the partitions do the rest. The totals have one row per partition, so
    broadcasting them is safe at any input size.
    """
    part = F.shiftright("at", PLACE_BITS)
    starts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        placed.groupBy(part.alias("part"))
        .agg(F.count(F.lit(1)).alias("part_rows"), F.sum(size).alias("part_size"))
        .select(
            "part",
            F.coalesce(F.sum("part_rows").over(starts), F.lit(0)).alias("rows_ahead"),
            F.coalesce(F.sum("part_size").over(starts), F.lit(0)).alias("size_ahead"),
        )
    )
    inside = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        placed.withColumn("part", part)
        .withColumn("size_inside", F.sum(size).over(inside) - F.col(size))
        .join(F.broadcast(totals), "part")
        .withColumn("row_before", F.col("rows_ahead") + F.col("at").bitwiseAND((1 << PLACE_BITS) - 1))
        .withColumn("size_before", F.col("size_ahead") + F.col("size_inside"))
        .drop("part", "size_inside", "rows_ahead", "size_ahead")
    )
