"""Payment messages: batch sizes and restarts change nothing, late messages are set aside, old state goes."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from foldframe.plans.sql import reference_sql
from foldframe.streaming import payment_intake
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir


def _deliver(table, target, parts, start, stop):
    bounds = [round(i * table.num_rows / parts) for i in range(parts + 1)]
    for i in range(start, stop):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), target / f"part-{i:03d}.parquet")


def wanted(root):
    rows = duck(root, reference_sql("payment_message_intake"))
    return rows.assign(PAID_DATE=rows.PAID_DATE.dt.date)


def test_batches_and_restarts_give_the_same_bookings(spark, tmp_path):
    root = data_dir("odd")
    table = pq.read_table(f"{root}/payment_messages.parquet").sort_by("RECEIVED_AT")
    expected = wanted(root)
    source, folder = tmp_path / "in", str(tmp_path / "work")
    source.mkdir()
    _deliver(table, source, 6, 0, 3)
    payment_intake.run(spark, str(source), folder, max_files_per_trigger=1)
    _deliver(table, source, 6, 3, 6)
    last = payment_intake.run(spark, str(source), folder, max_files_per_trigger=2)
    payment_intake.run(spark, str(source), folder)  # nothing new
    assert_same_rows(payment_intake.booked_payments(spark, folder).toPandas(), expected)
    aside = spark.read.parquet(f"{folder}/set_aside")
    assert aside.count() == duck(root, """
        SELECT count(*) FILTER ((SK_ID_PREV IS NULL OR PAID_AT IS NULL OR AMT_PAYMENT IS NULL OR isnan(AMT_PAYMENT)
                                 OR PAID_AT > RECEIVED_AT OR RECEIVED_AT > PAID_AT + INTERVAL 72 HOURS)) FROM payment_messages""").iloc[0, 0]
    kept = last.lastProgress["stateOperators"][0]["numRowsTotal"]
    assert kept < spark.read.parquet(f"{folder}/payments").select("PAYMENT_ID").distinct().count() / 4


def test_one_unordered_file_gives_the_same_bookings(spark):
    for scale in ("odd", "sf0.01"):
        root = data_dir(scale)
        assert_same_rows(payment_intake.payment_message_intake(spark, root).toPandas(), wanted(root))


def test_limits(spark, tmp_path):
    """Made-up messages: exactly at the limit, a second too late, received before paid, and a broken first delivery."""
    paid = dt.datetime(2024, 3, 30, 23, 59, 59)
    hours, second = dt.timedelta(hours=72), dt.timedelta(seconds=1)
    rows = [
        (1, 7, paid, paid + hours, 10.0), (2, 7, paid, paid + hours + second, 20.0), (3, 7, paid, paid - second, 40.0),
        (4, 7, paid, paid, float("nan")), (4, 7, paid, paid + second, 80.0), (4, 7, paid, paid + hours, 81.0), (5, None, paid, paid, 160.0),
    ]
    names = [field.split()[0] for field in payment_intake.MESSAGES.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.timestamp("us"), pa.timestamp("us"), pa.float64()]
    source = tmp_path / "in"
    source.mkdir()
    pq.write_table(pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names), source / "a.parquet")
    payment_intake.run(spark, str(source), str(tmp_path / "work"))
    (row,) = payment_intake.booked_payments(spark, str(tmp_path / "work")).collect()
    assert tuple(row) == (7, dt.date(2024, 3, 30), 2, 90.0)
    faults = {(r.PAYMENT_ID, r.fault) for r in spark.read.parquet(str(tmp_path / "work" / "set_aside")).collect()}
    assert faults == {(2, "late"), (3, "paid_after_received"), (4, "incomplete"), (5, "incomplete")}
