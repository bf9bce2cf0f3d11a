"""Contiguous shards of nearly equal bytes, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldframe.llm.tables import PLACE_BITS, in_order, running_totals

SHARDS = 24
#: Bytes that a row takes besides its text: the 64-bit id.
ROW_BYTES = 8


def shard_by_bytes(docs: DataFrame, order: list[Column], size: Column, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot``, the row's gapless place in its shard.

    The rows are put in one global order, in which each shard is a contiguous run. The running byte
    total ahead of a row plus half its size says into which of ``shards`` equal parts of the whole
    the row falls, so every cut lies within half a row of its target. One row larger than a part
    leaves neighbouring shards smaller or empty. Rows that are equal in ``order`` are told apart by
    their place in the input. An empty table gives an empty result. All columns of ``docs`` come back,
    but those named ``size``, ``shard`` or ``slot``, which are replaced.

    The rows travel once, into their order. Prefix sums use the sizes alone, and what comes back to
    the rows is one line per partition and shard.
    """
    rows = docs.select(F.struct(*order).alias("order"), size.alias("size"), F.struct("*").alias("row"))
    placed = in_order(rows, [F.col("order")], "ordered_documents")
    totals = running_totals(placed.select("at", "size"), "size")
    whole = placed.agg(F.sum("size")).first()[0] or 1
    cut = totals.withColumn("shard", F.expr(f"int(least({shards - 1}, floor({shards} * (size_before + size / 2) / {whole})))"))
    runs = cut.groupBy(F.shiftright("at", PLACE_BITS).alias("part"), "shard").agg(
        F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.min("row_before").alias("first_row")
    )
    runs = runs.withColumn("slot_before", F.col("first_row") - F.min("first_row").over(Window.partitionBy("shard")))
    runs = runs.drop("first_row").withColumnRenamed("part", "run_part")
    mine = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("size", "shard", "slot")]
    near = (F.shiftright("at", PLACE_BITS) == F.col("run_part")) & F.col("at").between(F.col("first_at"), F.col("last_at"))
    slot = F.col("slot_before") + F.col("at") - F.col("first_at")
    return placed.join(F.broadcast(runs), near).select(*mine, "size", "shard", slot.alias("slot"))


def text_bytes(text: str = "text") -> Column:
    """Bytes of a row: its text in UTF-8 (none for a null text) and its id."""
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + ROW_BYTES


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table in 24 shards of nearly equal bytes, ordered by id, with text checksums."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    sharded = shard_by_bytes(docs, [F.col("doc_id")], text_bytes())
    return sharded.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
