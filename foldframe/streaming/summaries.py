"""Upserted summary tables fed by Structured Streaming aggregations.

A streaming aggregation in ``update`` mode emits, per micro-batch, the current (absolute) values
of every group that received rows. ``foreachBatch`` writes those rows into the summary table as
one version folder per batch id (``batch=<id>``), overwriting that folder if the batch is replayed
after a failure. Together with the query's checkpoint (offsets and the aggregation state) this
makes every delivered row count exactly once across stops and restarts. Reading the table keeps,
per key, the row of the latest batch: a merge-on-read upsert that never rewrites old versions.

``compact`` bounds the read cost of a long-running stream: it writes the current rows as a snapshot
covering every completed batch so far (``_snapshots/upto=<id>``, ignored by the batch listing since
its name starts with an underscore). A running stream takes one every ``COMPACT_EVERY`` batches. Readers then take the newest complete snapshot plus only the
batch folders after it, which partition pruning selects without opening the older ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from foldframe.session import with_settings
from foldframe.sources.files import exists, names_in
from foldframe.sources.tables import table_path

BATCH = "batch"
SNAPSHOTS = "_snapshots"
SUCCESS = "_SUCCESS"
COMPACT_EVERY = 50

# Keeps the state of all groups on the executors' disks rather than in their memory.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def stream_source(root: str, name: str) -> str:
    """A glob of the table's path, so a single-file table and a folder of part files both stream."""
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def upsert_batches(summary_path: str, keys: list[str], compact_every: int = COMPACT_EVERY):
    """A ``foreachBatch`` function writing each batch's updated rows as its own version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{summary_path}/{BATCH}={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, summary_path, keys)

    return write


def run_stream(spark: SparkSession, source: str, schema: StructType | str, aggregate, keys: list[str],
               summary_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
               compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Process every file available under ``source`` and stop; resumable from ``checkpoint``.

    Returns the finished query, which tells its progress.
    """
    reader = with_settings(spark, STATE_STORE).readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = aggregate(reader.parquet(source))
    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batches(summary_path, keys, compact_every))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _completed(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Ids of the ``<prefix>=<id>`` subfolders of ``folder`` whose write finished (``_SUCCESS``)."""
    return sorted(int(name.split("=", 1)[1]) for name in names_in(spark, folder)
                  if name.startswith(prefix + "=") and exists(spark, f"{folder}/{name}/{SUCCESS}"))


def _versions(spark: SparkSession, summary_path: str) -> DataFrame:
    """Rows of the newest complete snapshot and of every batch written after it, with their batch."""
    snapshots = _completed(spark, f"{summary_path}/{SNAPSHOTS}", "upto")
    versions = spark.read.parquet(summary_path).withColumn(BATCH, F.col(BATCH).cast("bigint"))
    if not snapshots:
        return versions
    upto = snapshots[-1]
    snapshot = spark.read.parquet(f"{summary_path}/{SNAPSHOTS}/upto={upto}")
    return snapshot.unionByName(versions.where(F.col(BATCH) > upto))


def _latest(versions: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in versions.columns if c not in keys and c != BATCH]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values, BATCH), F.col(BATCH)).alias("v"))
    return latest.select(*keys, "v.*")


def latest_rows(spark: SparkSession, summary_path: str, keys: list[str]) -> DataFrame:
    """The current table: per key, the row written by the latest batch."""
    return _latest(_versions(spark, summary_path), keys).drop(BATCH)


def compact(spark: SparkSession, summary_path: str, keys: list[str]) -> int | None:
    """Snapshot the current rows of every completed batch; return the last batch id it covers.

    Safe beside a running stream: only batch folders whose write finished are included, and a
    reader keeps using the previous snapshot until this one's own write has finished.
    """
    done = _completed(spark, summary_path, BATCH)
    if not done:
        return None
    upto = done[-1]
    previous = _completed(spark, f"{summary_path}/{SNAPSHOTS}", "upto")
    if previous and previous[-1] >= upto:
        return previous[-1]
    current = _latest(_versions(spark, summary_path).where(F.col(BATCH) <= upto), keys)
    current.write.mode("overwrite").parquet(f"{summary_path}/{SNAPSHOTS}/upto={upto}")
    return upto
