"""Streaming summaries: batch sizes, stops, restarts and repeated deliveries change nothing."""

import pyarrow.parquet as pq

from foldframe.plans.bureau import bureau_balance_features
from foldframe.plans.previous import installment_frame
from foldframe.sources.files import names_in
from foldframe.sources.tables import nan_to_null, schema_of, table_path
from foldframe.streaming import bureau_balance_stream, installment_stream
from foldframe.streaming.summaries import run_stream
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _deliver(table, target, parts, start, stop):
    """Write row slices [start, stop) of ``parts`` equal slices of a table as separate arrival files."""
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(start, stop):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), target / f"part-{i:03d}.parquet")


def test_bureau_balance_stream_survives_restarts(spark, tmp_path):
    root = data_dir("odd")
    table = pq.read_table(table_path(root, "bureau_balance"))
    source, summary, checkpoint = tmp_path / "in", str(tmp_path / "summary"), str(tmp_path / "cp")
    source.mkdir()
    _deliver(table, source, 6, 0, 2)
    bureau_balance_stream.run(spark, str(source), summary, checkpoint, max_files_per_trigger=1)
    _deliver(table, source, 6, 2, 5)
    bureau_balance_stream.run(spark, str(source), summary, checkpoint, max_files_per_trigger=2)
    bureau_balance_stream.run(spark, str(source), summary, checkpoint)  # nothing new: no double counting
    _deliver(table, source, 6, 5, 6)
    bureau_balance_stream.run(spark, str(source), summary, checkpoint, max_files_per_trigger=1)
    got = bureau_balance_stream.read_summary(spark, summary).toPandas()
    want = bureau_balance_features(spark, root).toPandas()
    assert sorted(got.columns) == sorted(want.columns)
    assert_same_rows(got, want)


def test_installment_stream_counts_repeated_deliveries(spark, tmp_path):
    root = data_dir("sf0.001")
    table = pq.read_table(table_path(root, "installments_payments"))
    source, summary, checkpoint = tmp_path / "in", str(tmp_path / "summary"), str(tmp_path / "cp")
    source.mkdir()
    _deliver(table, source, 4, 0, 3)
    installment_stream.run(spark, str(source), summary, checkpoint, max_files_per_trigger=1)
    _deliver(table, source, 4, 3, 4)
    # The first slice arrives a second time, as a new file: its rows count twice.
    pq.write_table(table.slice(0, round(table.num_rows / 4)), source / "again-000.parquet")
    installment_stream.run(spark, str(source), summary, checkpoint, max_files_per_trigger=3)
    got = installment_stream.read_summary(spark, summary).toPandas()
    delivered = nan_to_null(spark.read.schema(schema_of("installments_payments")).parquet(str(source)))
    want = installment_frame(delivered).to_df().toPandas()
    assert sorted(got.columns) == sorted(want.columns)
    assert_same_rows(got, want)


def test_compacted_summary_reads_the_same(spark, tmp_path):
    from foldframe.streaming.summaries import compact

    root = data_dir("odd")
    table = pq.read_table(table_path(root, "installments_payments"))
    source, summary, checkpoint = tmp_path / "in", str(tmp_path / "summary"), str(tmp_path / "cp")
    source.mkdir()
    _deliver(table, source, 5, 0, 2)
    installment_stream.run(spark, str(source), summary, checkpoint, max_files_per_trigger=1)
    first = compact(spark, summary, [installment_stream.LOAN])
    assert first == 1
    assert compact(spark, summary, [installment_stream.LOAN]) == first  # nothing new: snapshot kept
    _deliver(table, source, 5, 2, 4)
    installment_stream.run(spark, str(source), summary, checkpoint, max_files_per_trigger=1)
    assert compact(spark, summary, [installment_stream.LOAN]) == 3
    _deliver(table, source, 5, 4, 5)
    installment_stream.run(spark, str(source), summary, checkpoint, max_files_per_trigger=1)
    got = installment_stream.read_summary(spark, summary).toPandas()
    want = installment_frame(nan_to_null(spark.read.schema(schema_of("installments_payments"))
                                         .parquet(table_path(root, "installments_payments")))).to_df().toPandas()
    assert sorted(got.columns) == sorted(want.columns)
    assert_same_rows(got, want)


def test_running_stream_compacts_by_itself(spark, tmp_path):
    source, summary = tmp_path / "in", str(tmp_path / "summary")
    source.mkdir()
    table = pq.read_table(table_path(data_dir("odd"), "bureau_balance"))
    _deliver(table, source, 5, 0, 5)
    keys = [bureau_balance_stream.CREDIT, "STATUS"]
    run_stream(spark, str(source), schema_of("bureau_balance"), bureau_balance_stream.per_status, keys, summary,
               str(tmp_path / "cp"), max_files_per_trigger=1, compact_every=2)
    assert "upto=3" in names_in(spark, f"{summary}/_snapshots")
    got = bureau_balance_stream.read_summary(spark, summary).toPandas()
    assert_same_rows(got, bureau_balance_features(spark, data_dir("odd")).toPandas())
