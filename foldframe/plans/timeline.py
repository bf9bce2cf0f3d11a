"""Credit histories in time: month by month, and as they stood on the day of each earlier decision."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldframe.sources.tables import read_table
from foldframe.sources.views import sql_source

LOAN = "SK_ID_PREV"
APPLICANT = "SK_ID_CURR"

#: Rows that a task adds up at most, about. Nearly every row is a group of its own at first, so adding up
#: where the rows are read would take memory in proportion to the files.
TASK_ROWS = 500_000


def tasks_for(*tables: DataFrame) -> int:
    """Into how many tasks the rows of ``tables`` are dealt."""
    return -(-sum(table.count() for table in tables) // TASK_ROWS) or 1


# Each history is reduced to credits or loans and months before it meets its owner. Copies of a month count once.
MONTHLY_HISTORY = """
WITH credits AS (
  SELECT SK_ID_BUREAU, MONTHS_BALANCE AS month, max(STATUS IN ('1', '2', '3', '4', '5')) AS overdue
  FROM (SELECT /*+ REPARTITION({credit_tasks}, SK_ID_BUREAU) */ * FROM bureau_balance) GROUP BY ALL),
cards AS (SELECT DISTINCT SK_ID_PREV, MONTHS_BALANCE, SK_DPD, AMT_BALANCE FROM credit_card_balance),
loans AS (
  SELECT SK_ID_PREV, month, max(SK_DPD) AS past_due, sum(AMT_BALANCE) AS card_balance, sum(AMT_PAYMENT) AS paid
  FROM (SELECT /*+ REPARTITION({loan_tasks}, SK_ID_PREV) */ * FROM (
    SELECT SK_ID_PREV, MONTHS_BALANCE AS month, SK_DPD, CAST(NULL AS DOUBLE) AS AMT_BALANCE, CAST(NULL AS DOUBLE) AS AMT_PAYMENT
    FROM pos_cash_balance
    UNION ALL SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD, AMT_BALANCE, NULL FROM cards
    UNION ALL SELECT SK_ID_PREV, DAYS_ENTRY_PAYMENT DIV 30, NULL, NULL, AMT_PAYMENT
    FROM installments_payments WHERE DAYS_ENTRY_PAYMENT IS NOT NULL))
  GROUP BY SK_ID_PREV, month),
months AS (
  SELECT SK_ID_CURR, month, 1 AS credit_months, CAST(coalesce(overdue, false) AS INT) AS overdue_months,
         CAST(NULL AS BIGINT) AS past_due, CAST(NULL AS DOUBLE) AS card_balance, CAST(NULL AS DOUBLE) AS paid
  FROM credits JOIN bureau USING (SK_ID_BUREAU)
  UNION ALL SELECT SK_ID_CURR, month, 0, 0, past_due, card_balance, paid
  FROM loans JOIN previous_application USING (SK_ID_PREV))
SELECT SK_ID_CURR, month, sum(credit_months) AS credit_months, sum(overdue_months) AS overdue_months,
       max(past_due) AS max_days_past_due, coalesce(sum(card_balance), 0) AS card_balance, coalesce(sum(paid), 0) AS paid
FROM months WHERE SK_ID_CURR IS NOT NULL AND month IS NOT NULL
GROUP BY SK_ID_CURR, month
"""


def monthly_history(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant and month: credit months, arrears, card balances and payments, from SQL over the typed tables."""
    credits, *loans = (read_table(spark, root, name) for name in ("bureau_balance", "pos_cash_balance", "credit_card_balance", "installments_payments"))
    return sql_source(spark, root, MONTHLY_HISTORY.format(credit_tasks=tasks_for(credits), loan_tasks=tasks_for(*loans)))


FIGURES = ["earlier_applications", "earlier_credit", "bureau_credits", "bureau_credit_sum", "payments", "paid", "late_payments"]


def history_at_decision(spark: SparkSession, root: str) -> DataFrame:
    """Each earlier application with what was known before the day of its decision, nothing of the day itself.

    Events are added up per applicant and day first. The running totals then have at most one row per
    day, however many loans and payments an applicant has, and meet the applications by applicant and day.
    """
    loans = read_table(spark, root, "previous_application").select(LOAN, APPLICANT, "DAYS_DECISION", "AMT_CREDIT")
    credits = read_table(spark, root, "bureau")
    paid = read_table(spark, root, "installments_payments").where("DAYS_ENTRY_PAYMENT IS NOT NULL")
    payments = paid.repartition(tasks_for(paid), LOAN).groupBy(LOAN, "DAYS_ENTRY_PAYMENT").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("AMT_PAYMENT").alias("paid"),
        F.count_if(F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")).alias("late_payments"))

    def daily(rows: DataFrame, day: str, **figures) -> DataFrame:
        columns = [figures.get(name, F.lit(None)).cast("double" if name in ("earlier_credit", "bureau_credit_sum", "paid") else "bigint").alias(name)
                   for name in FIGURES]
        kept = rows.where(F.col(APPLICANT).isNotNull() & F.col(day).isNotNull())
        return kept.select(APPLICANT, F.col(day).alias("day"), *columns)

    events = [
        daily(loans, "DAYS_DECISION", earlier_applications=F.lit(1), earlier_credit=F.col("AMT_CREDIT")),
        daily(credits, "DAYS_CREDIT", bureau_credits=F.lit(1), bureau_credit_sum=F.col("AMT_CREDIT_SUM")),
        daily(payments.join(loans.select(LOAN, APPLICANT), LOAN), "DAYS_ENTRY_PAYMENT", **{c: F.col(c) for c in ("payments", "paid", "late_payments")}),
    ]
    days = reduce(DataFrame.unionAll, events).groupBy(APPLICANT, "day").agg(*[F.sum(name).alias(name) for name in FIGURES])
    before = Window.partitionBy(APPLICANT).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select(APPLICANT, F.col("day").alias("DAYS_DECISION"), *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name) for name in FIGURES])
    return loans.join(known, [APPLICANT, "DAYS_DECISION"], "left").select(LOAN, APPLICANT, "DAYS_DECISION", *FIGURES)
