"""Booking payment messages per loan and day as they arrive.

The provider delivers some messages again, some late and some broken. Broken and late ones go to a
table of their own. Of the others each payment counts once, through the message that came first.

The stream keeps the first message of each payment by the time it was paid. Messages arrive in order
and count only within ``LATEST`` hours of the payment, so a payment's state is dropped once the stream
is past that time: whatever still comes for it is set aside anyway. Reading adds the payments up.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foldframe.session import work_path
from foldframe.streaming.summaries import latest_rows, run_stream, stream_source

LOAN = "SK_ID_PREV"
MESSAGES = "PAYMENT_ID bigint, SK_ID_PREV bigint, PAID_AT timestamp_ntz, RECEIVED_AT timestamp_ntz, AMT_PAYMENT double"
#: Hours after the payment until which a message counts.
LATEST = 72
#: Hours that state is kept longer: the stream's clock knows time zones, and clocks are put forward.
SLACK = 2
PAYMENT = ["PAYMENT_ID", "PAID_AT"]


def fault() -> Column:
    """Why a message is set aside: ``incomplete``, ``paid_after_received`` or ``late``; NULL if it counts."""
    amount = F.nanvl(F.col("AMT_PAYMENT"), F.lit(None).cast("double"))
    return (
        F.when(F.col(LOAN).isNull() | F.col("PAID_AT").isNull() | amount.isNull(), "incomplete")
        .when(F.col("PAID_AT") > F.col("RECEIVED_AT"), "paid_after_received")
        .when(F.col("RECEIVED_AT") > F.col("PAID_AT") + F.expr(f"INTERVAL {LATEST} HOURS"), "late")
    )


def first_messages(messages: DataFrame) -> DataFrame:
    """Per payment the loan and amount of its earliest message that counts."""
    return (
        messages.where(fault().isNull())
        .withColumn("clock", F.col("PAID_AT").cast("timestamp"))
        .withWatermark("clock", f"{LATEST + SLACK} hours")
        .groupBy(*PAYMENT, "clock")
        .agg(F.min(F.struct("RECEIVED_AT", LOAN, "AMT_PAYMENT")).alias("first"))
        .select(*PAYMENT, "first.*")
    )


def set_aside(spark: SparkSession, source: str, path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append messages that do not count, with their ``fault``, to the table at ``path``."""
    reader = spark.readStream.schema(MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    faulty = reader.parquet(source).withColumn("fault", fault()).where("fault IS NOT NULL")
    query = faulty.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path)
    query.awaitTermination()


def run(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Take in every new file of ``source``, in order of arrival, and stop.

    Payments, set-aside messages and the progress of both lie under ``folder``; called again, the job
    goes on where it stopped.
    """
    set_aside(spark, source, f"{folder}/set_aside", f"{folder}/set_aside_progress", max_files_per_trigger)
    return run_stream(spark, source, MESSAGES, first_messages, PAYMENT, f"{folder}/payments", f"{folder}/progress", max_files_per_trigger)


def booked_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments counted and their sum per loan and calendar day of payment."""
    first = latest_rows(spark, f"{folder}/payments", PAYMENT)
    once = first.groupBy("PAYMENT_ID").agg(F.min(F.struct("RECEIVED_AT", LOAN, "PAID_AT", "AMT_PAYMENT")).alias("m")).select("m.*")
    return once.groupBy(LOAN, F.col("PAID_AT").cast("date").alias("PAID_DATE")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("AMT_PAYMENT").alias("AMT_PAYMENT_SUM"))


def payment_message_intake(spark: SparkSession, root: str) -> DataFrame:
    """Stream the payment messages of ``root`` into the booked payments and return those per loan and day.

    Tables and progress belong to ``root``: called again, the job takes in only new files.
    """
    folder = work_path(spark, "streams", "payment_messages", sha256(root.encode()).hexdigest()[:16])
    run(spark, stream_source(root, "payment_messages"), folder)
    return booked_payments(spark, folder)
