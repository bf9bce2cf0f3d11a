"""Loading the credit tables as they are delivered, in CSV files, with control totals to check the delivery by."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldframe.functions.sqltext import ident, select_sql, string_literal
from foldframe.session import work_path
from foldframe.sources.tables import TABLES, read_csv_table


def control_totals(table: DataFrame, name: str) -> DataFrame:
    """Per column of ``table``: rows, filled rows, distinct values and the sum of its values.

    The sum is over numbers, or over the UTF-8 bytes of text. All columns are counted in one pass:
    equal values of a column are combined before they travel, and one that fills most rows costs one
    row per task.
    """
    cells = []
    for i, field in enumerate(table.schema.fields):
        c = ident(field.name)
        text = field.dataType.typeName() == "string"
        # Zero and minus zero are one number.
        value, size = (c, f"octet_length({c})") if text else (f"CAST({c} + 0 AS STRING)", c)
        cells.append(f"named_struct('i', {i}, 'value', {value}, 'size', CAST({size} AS DOUBLE))")
    values = select_sql(table, [f"inline(array({', '.join(cells)}))"]).groupBy("i", "value").agg(
        F.count(F.lit(1)).alias("times"), F.max("size").alias("size"))
    totals = values.groupBy("i").agg(
        F.sum("times").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("times"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.col("times") * F.col("size")), F.lit(0.0)).alias("control_total"))
    # A table without rows has a line for each of its columns too.
    columns = table.sparkSession.createDataFrame([(i, c) for i, c in enumerate(table.columns)], "i int, column_name string")
    return select_sql(columns.join(totals, "i", "left"), [
        f"{string_literal(name)} AS table_name", "column_name", "coalesce(rows, 0) AS rows", "coalesce(filled, 0) AS filled",
        "coalesce(distinct_values, 0) AS distinct_values", "coalesce(control_total, 0) AS control_total"])


def load_csv_delivery(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the eight tables, delivered as ``<name>.csv`` under ``folder``, as typed tables and total them.

    The tables lie in ``out_dir``, or in a new folder of the session's work folder; existing ones are
    never replaced. The totals are those of the loaded tables.
    """
    out_dir = (out_dir or work_path(spark, "tables", unique=True)).rstrip("/")
    totals = []
    for name in TABLES:
        read_csv_table(spark, folder, name).write.parquet(f"{out_dir}/{name}.parquet")
        totals.append(control_totals(spark.read.parquet(f"{out_dir}/{name}.parquet"), name))
    return reduce(DataFrame.unionAll, totals)
