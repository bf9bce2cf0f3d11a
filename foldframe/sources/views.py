"""SQL over the credit tables: each typed table registered as a temporary view under its name.

The views are the typed tables of :func:`foldframe.sources.tables.read_table` (declared schemas,
NaN as NULL), so a query written against them sees exactly what the feature jobs see, and its
filters and projections still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldframe.sources.tables import TABLES, read_table


def register_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Register each table of ``root`` as a session-scoped temporary view; return the view names."""
    names = list(names or TABLES)
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return names


def sql_source(spark: SparkSession, root: str, query: str) -> DataFrame:
    """The result of a SQL query over the tables of ``root``, registered under their own names."""
    register_tables(spark, root)
    return spark.sql(query)
