"""Earlier-application jobs: per-loan history summaries and their roll-up to applicants.

Three monthly or payment histories (point-of-sale/cash balances, instalment payments, card
balances) are summarised per loan (``SK_ID_PREV``), attached to the loan in that order, and the
loans are folded into one row per applicant by ordered rules. The children's own ``SK_ID_CURR``
is ignored: a history row reaches an applicant only through its loan.

Per-loan aggregation shuffles on the loan id, which is never hot. The applicant-level fold
aggregates map-side; its exact medians isolate hot applicants (see
:mod:`foldframe.operators.median`), since one applicant may own a large share of all loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldframe.functions.aggregates import BOOL, DOUBLE
from foldframe.functions.naming import internal_name
from foldframe.operators.aggregate import (
    Rule, aggregate_by_rules, aggregate_by_spec, both, contains, every, from_origin, named, of_kind,
)
from foldframe.operators.encode import Vocabulary, one_hot
from foldframe.operators.frame import Feature, Frame
from foldframe.operators.joins import left_join, left_join_all
from foldframe.session import case_sensitive
from foldframe.sources.tables import read_table

LOAN = "SK_ID_PREV"
APPLICANT = "SK_ID_CURR"


def _loan_rows(df: DataFrame) -> Frame:
    """A history table keyed by loan, its own applicant id dropped."""
    return Frame.of(df, LOAN, drop=[APPLICANT])


# ---------------------------------------------------------------- point-of-sale and cash balances

POS_SPEC = {
    "MONTHS_BALANCE": ["min", "max", "size"],
    "CNT_INSTALMENT": ["min", "max", "mean"],
    "CNT_INSTALMENT_FUTURE": ["min", "max", "mean"],
    "SK_DPD": ["mean", "sum"],
    "SK_DPD_DEF": ["mean", "sum"],
}


def pos_cash_frame(pos: DataFrame, vocab: Vocabulary | None = None) -> Frame:
    encoded = one_hot(_loan_rows(pos), vocab)
    spec = dict(POS_SPEC)
    for f in encoded.features:
        if f.origin == "dummy":
            spec[f.name] = ["any", "sum"]
    return aggregate_by_spec(encoded, LOAN, spec)


def pos_cash_features(spark: SparkSession, root: str) -> DataFrame:
    spark = case_sensitive(spark)
    return pos_cash_frame(read_table(spark, root, "pos_cash_balance")).to_df()


# ---------------------------------------------------------------- instalment payments

INSTALMENT_SPEC = {
    "NUM_INSTALMENT_VERSION": ["nunique"],
    "NUM_INSTALMENT_NUMBER": ["max", "min"],
    "DAYS_INSTALMENT": ["min", "max", "mean"],
    "DAYS_ENTRY_PAYMENT": ["min", "max", "mean"],
    "AMT_INSTALMENT": ["sum", "mean"],
    "AMT_PAYMENT": ["mean", "sum"],
}


def installment_frame(payments: DataFrame) -> Frame:
    return aggregate_by_spec(_loan_rows(payments), LOAN, INSTALMENT_SPEC)


def installment_features(spark: SparkSession, root: str) -> DataFrame:
    return installment_frame(read_table(spark, root, "installments_payments")).to_df()


#: Sums of payments may miss the amount owed by a rounding error.
HALF_CENT = 0.005


def installment_payment_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per loan: how punctually and how fully its instalments were paid.

    An instalment is a number within a version of the loan's calendar; all payments towards it count
    together, and the last one says when it was paid. An instalment counts as paid when both its due day and its payment day are known; it is late
    when paid after the due day. ``DAYS_LATE`` is the days paid after the due day (0 when on time),
    ``DAYS_EARLY`` the days before it. Shares and means are over paid instalments and NULL for a
    loan without any; the amount columns ignore rows whose amounts are missing. Both
    ``groupBy`` steps combine map-side, so a loan with an outsized payment history only adds partial rows.
    """
    instalments = (
        read_table(spark, root, "installments_payments")
        .where(F.col(LOAN).isNotNull())
        .groupBy(LOAN, "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER")
        .agg(
            F.max("DAYS_INSTALMENT").alias("DAYS_INSTALMENT"),
            F.max("DAYS_ENTRY_PAYMENT").alias("DAYS_ENTRY_PAYMENT"),
            F.max("AMT_INSTALMENT").alias("AMT_INSTALMENT"),
            F.sum("AMT_PAYMENT").alias("AMT_PAYMENT"),
        )
    )
    due, paid_on = F.col("DAYS_INSTALMENT"), F.col("DAYS_ENTRY_PAYMENT")
    is_paid = due.isNotNull() & paid_on.isNotNull()
    delay = F.when(is_paid, paid_on - due)
    # greatest() skips NULLs, so the guard keeps unpaid instalments out of the day counts.
    late = F.when(is_paid, F.greatest(delay, F.lit(0)))
    early = F.when(is_paid, F.greatest(-delay, F.lit(0)))
    owed, paid = F.col("AMT_INSTALMENT"), F.col("AMT_PAYMENT")
    amounts_known = owed.isNotNull() & paid.isNotNull()
    return instalments.groupBy(LOAN).agg(
        F.count(F.lit(1)).alias("INSTALMENTS"),
        F.count_if(is_paid).alias("PAID_INSTALMENTS"),
        F.avg(F.when(is_paid, (delay > 0).cast("double"))).alias("LATE_SHARE"),
        F.avg(late).alias("DAYS_LATE_MEAN"),
        F.max(late).alias("DAYS_LATE_MAX"),
        F.avg(early).alias("DAYS_EARLY_MEAN"),
        F.avg(F.when(amounts_known, (owed - paid > HALF_CENT).cast("double"))).alias("UNDERPAID_SHARE"),
        F.coalesce(F.sum(F.when(amounts_known, owed - paid)), F.lit(0.0)).alias("AMOUNT_SHORT_SUM"),
    )


def applicant_payment_behaviour(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant with earlier loans: the loan-level punctuality figures rolled up through the loans.

    Payments reach an applicant only through its loan (the payment rows' own applicant id is not
    used), like every other history summary. Loans without payments count in ``LOANS`` but add
    nothing to the means; the means are unweighted over loans, so a loan with many instalments
    weighs as much as one with few. Both levels aggregate map-side before their shuffle.
    """
    per_loan = installment_payment_delay(spark, root)
    loans = read_table(spark, root, "previous_application").select(LOAN, APPLICANT).where(F.col(APPLICANT).isNotNull())
    joined = loans.join(per_loan, LOAN, "left")
    return joined.groupBy(APPLICANT).agg(
        F.count(F.lit(1)).alias("LOANS"),
        F.count("INSTALMENTS").alias("LOANS_WITH_PAYMENTS"),
        F.avg("LATE_SHARE").alias("LATE_SHARE_MEAN"),
        F.max("LATE_SHARE").alias("LATE_SHARE_MAX"),
        F.avg("DAYS_LATE_MEAN").alias("DAYS_LATE_MEAN_MEAN"),
        F.max("DAYS_LATE_MAX").alias("DAYS_LATE_MAX"),
        F.avg("UNDERPAID_SHARE").alias("UNDERPAID_SHARE_MEAN"),
        F.coalesce(F.sum("AMOUNT_SHORT_SUM"), F.lit(0.0)).alias("AMOUNT_SHORT_SUM"),
    )


# ---------------------------------------------------------------- card balances

CARD_COUNTS = ["CNT_INSTALMENT_MATURE_CUM", "CNT_DRAWINGS_OTHER_CURRENT", "CNT_DRAWINGS_ATM_CURRENT",
               "CNT_DRAWINGS_POS_CURRENT", "CNT_DRAWINGS_CURRENT"]

# The month rule names MONTH_BALANCE, a spelling the card table does not use, so its
# MONTHS_BALANCE falls through to mean and sum like every other column; status dummies too.
CARD_RULES = [
    Rule(named("MONTH_BALANCE"), ("min", "max", "size")),
    Rule(named(*CARD_COUNTS), ("sum",)),
    Rule(every(), ("mean", "sum")),
]


def credit_card_frame(cards: DataFrame, vocab: Vocabulary | None = None) -> Frame:
    return aggregate_by_rules(one_hot(_loan_rows(cards), vocab), LOAN, CARD_RULES)


def credit_card_features(spark: SparkSession, root: str) -> DataFrame:
    spark = case_sensitive(spark)
    return credit_card_frame(read_table(spark, root, "credit_card_balance")).to_df()


def card_status_shares(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots per card loan and status, and their share of the loan's snapshots."""
    cards = read_table(spark, root, "credit_card_balance")
    counts = cards.groupBy(LOAN, "NAME_CONTRACT_STATUS").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(LOAN))
    return counts.withColumn("share", F.col("rows") / total)


# ---------------------------------------------------------------- earlier applications

RATE_WEIGHTS = {
    "WEIGHTED_RATE_DOWN": "RATE_DOWN_PAYMENT",
    "WEIGHTED_RATE_INTEREST_PRIMARY": "RATE_INTEREST_PRIMARY",
    "WEIGHTED_RATE_INTEREST_PRIVILEGED": "RATE_INTEREST_PRIVILEGED",
}


def credit_card_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Per card loan: how much of the credit limit the balance used, over its monthly snapshots.

    Repeated snapshots (copies of one month) count once. Utilisation is balance over limit in
    months with a positive limit, NULL otherwise; ``MONTHS_OVER_LIMIT`` counts months whose
    balance exceeded the limit. The de-duplication shuffles on (loan, month), which spreads a loan
    with a very long history over many tasks; the per-loan aggregate then combines map-side.
    """
    cards = read_table(spark, root, "credit_card_balance").where(F.col(LOAN).isNotNull())
    months = cards.select(LOAN, "MONTHS_BALANCE", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL").distinct()
    balance, limit = F.col("AMT_BALANCE"), F.col("AMT_CREDIT_LIMIT_ACTUAL")
    usage = F.when(limit > 0, balance / limit)
    return months.groupBy(LOAN).agg(
        F.count(F.lit(1)).alias("MONTHS"),
        F.avg(usage).alias("UTILISATION_MEAN"),
        F.max(usage).alias("UTILISATION_MAX"),
        F.count_if((limit > 0) & (balance > limit)).alias("MONTHS_OVER_LIMIT"),
    )


def previous_decision_history(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant: how earlier applications were decided and how recently.

    Shares are over applications with a known status; statuses match exactly, as everywhere in
    the library, so a variant spelling such as ``APPROVED`` is neither approved nor declined.
    ``LAST_DECISION_DAYS`` and ``LAST_DECLINE_DAYS`` are the latest decision days (negative: days
    before the current application), NULL when there is none. One map-side aggregation.
    """
    prev = read_table(spark, root, "previous_application").where(F.col(APPLICANT).isNotNull())
    status, day = F.col("NAME_CONTRACT_STATUS"), F.col("DAYS_DECISION")
    known = status.isNotNull()
    return prev.groupBy(APPLICANT).agg(
        F.count(F.lit(1)).alias("APPLICATIONS"),
        F.count_if(known).alias("DECIDED"),
        F.avg(F.when(known, (status == "Approved").cast("double"))).alias("APPROVED_SHARE"),
        F.avg(F.when(known, (status == "Declined").cast("double"))).alias("DECLINED_SHARE"),
        F.max(day).alias("LAST_DECISION_DAYS"),
        F.max(F.when(status == "Declined", day)).alias("LAST_DECLINE_DAYS"),
    )


def weight_rates(frame: Frame) -> Frame:
    """Replace each rate by rate x credit amount (an amount, never divided by a total), appended last."""
    amount = frame.feature("AMT_CREDIT").sql
    kept = [f for f in frame.features if f.name not in RATE_WEIGHTS.values()]
    new = [Feature(n, internal_name(), DOUBLE, "own") for n in RATE_WEIGHTS]
    extra = {f.col: f"{frame.feature(RATE_WEIGHTS[f.name]).sql} * {amount}" for f in new}
    projected = frame.project(kept, extra)
    return Frame(projected.df, frame.keys, kept + new)


def weighted_rates(spark: SparkSession, root: str) -> DataFrame:
    prev = Frame.of(read_table(spark, root, "previous_application"), LOAN)
    weighted = weight_rates(prev)
    return weighted.select(list(RATE_WEIGHTS)).to_df()


DAYS_COLUMNS = ["DAYS_DECISION", "DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION",
                "DAYS_LAST_DUE", "DAYS_TERMINATION"]

# Applicant-level rules for earlier loans; the first matching rule wins. Booleans of the table's
# own encoding get ``any``; flags attached from a history are nullable numbers in spirit (a loan
# without history has none) and take mean and median, read as 1 and 0.
PREVIOUS_RULES = [
    Rule(both(of_kind(BOOL), from_origin("dummy")), ("any",)),
    Rule(contains("SUM"), ("sum",)),
    Rule(lambda f: "MEAN" in f.name or f.name in DAYS_COLUMNS, ("mean",)),
    Rule(named("NFLAG_INSURED_ON_APPROVAL"), ("mean", "any", "sum")),
    Rule(named("SELLERPLACE_AREA"), ("min", "max")),
    Rule(named("CNT_PAYMENT"), ("min", "max", "mean")),
    Rule(every(), ("mean", "median")),
]


def previous_loans(prev: DataFrame, vocab: Vocabulary | None = None) -> Frame:
    """Earlier applications keyed by loan: text one-hot encoded, rates weighted."""
    return weight_rates(one_hot(Frame.of(prev, LOAN), vocab))


def attach_histories(loans: Frame, pos: Frame, payments: Frame, cards: Frame) -> Frame:
    """Attach per-loan summaries in order: balances (_PCB), payments (_INST), cards (_CC)."""
    return left_join_all(loans, [(pos, "_PCB"), (payments, "_INST"), (cards, "_CC")], LOAN, origin="joined")


def rekey_by_applicant(frame: Frame) -> Frame:
    """Drop the loan id and key the loan rows by their applicant."""
    return frame.rekey(APPLICANT)


def previous_application_frame(prev: DataFrame, pos: DataFrame, payments: DataFrame, cards: DataFrame) -> Frame:
    """One row per applicant from earlier loans and their histories."""
    loans = attach_histories(previous_loans(prev), pos_cash_frame(pos), installment_frame(payments),
                             credit_card_frame(cards))
    return aggregate_by_rules(rekey_by_applicant(loans), APPLICANT, PREVIOUS_RULES)


def previous_application_features(spark: SparkSession, root: str) -> DataFrame:
    spark = case_sensitive(spark)
    return previous_application_frame(
        read_table(spark, root, "previous_application"), read_table(spark, root, "pos_cash_balance"),
        read_table(spark, root, "installments_payments"), read_table(spark, root, "credit_card_balance"),
    ).to_df()


def previous_core_frame(prev: DataFrame) -> Frame:
    """The applicant-level summary of the earlier applications' own columns only."""
    return aggregate_by_rules(rekey_by_applicant(previous_loans(prev)), APPLICANT, PREVIOUS_RULES)


def previous_application_core_features(spark: SparkSession, root: str) -> DataFrame:
    spark = case_sensitive(spark)
    return previous_core_frame(read_table(spark, root, "previous_application")).to_df()


# History columns seen through the loan level: SUM -> sum, else MEAN -> mean, else mean and median.
ROLLUP_RULES = [
    Rule(contains("SUM"), ("sum",)),
    Rule(contains("MEAN"), ("mean",)),
    Rule(every(), ("mean", "median")),
]


def previous_history_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Two-level roll-ups of balance, payment and card summaries through each applicant's loans."""
    prev = read_table(spark, root, "previous_application").select(LOAN, APPLICANT)
    loans = attach_histories(
        Frame.of(prev, LOAN),
        pos_cash_frame(read_table(spark, root, "pos_cash_balance")),
        installment_frame(read_table(spark, root, "installments_payments")),
        credit_card_frame(read_table(spark, root, "credit_card_balance")),
    )
    return aggregate_by_rules(rekey_by_applicant(loans), APPLICANT, ROLLUP_RULES).to_df()


def previous_application_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant: credit extremes, total, mean, exact median, loan count, distinct statuses, insurance."""
    prev = read_table(spark, root, "previous_application").select(
        APPLICANT, LOAN, "AMT_CREDIT", "NAME_CONTRACT_STATUS", "NFLAG_INSURED_ON_APPROVAL")
    spec = {
        "AMT_CREDIT": ["min", "max", "sum", "mean", "median"],
        LOAN: ["size"],
        "NAME_CONTRACT_STATUS": ["nunique"],
        "NFLAG_INSURED_ON_APPROVAL": ["any"],
    }
    return aggregate_by_spec(Frame.of(prev, APPLICANT), APPLICANT, spec).to_df()


def suffix_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Days-past-due summaries from balances and cards on each loan; clashing card names get _CC."""
    dpd = {"SK_DPD": ["mean", "sum"], "SK_DPD_DEF": ["mean", "sum"]}
    pos = aggregate_by_spec(_loan_rows(read_table(spark, root, "pos_cash_balance")), LOAN, dpd)
    cards = aggregate_by_spec(_loan_rows(read_table(spark, root, "credit_card_balance")), LOAN, dpd)
    loans = Frame.of(read_table(spark, root, "previous_application").select(LOAN), LOAN)
    return left_join_all(loans, [(pos, ""), (cards, "_CC")], LOAN).to_df()


def payment_mean_of_means(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant: loan count, unweighted mean of loan mean payments, and total paid."""
    payments = aggregate_by_spec(_loan_rows(read_table(spark, root, "installments_payments")), LOAN,
                                 {"AMT_PAYMENT": ["mean", "sum"]})
    prev = Frame.of(read_table(spark, root, "previous_application").select(LOAN, APPLICANT), LOAN)
    loans = rekey_by_applicant(left_join(prev, payments, LOAN))
    one = Feature("loans", internal_name(), "long")
    counted = Frame(loans.project(loans.features, {one.col: "1"}).df, loans.keys, loans.features + [one])
    spec = {"loans": ["size"], "AMT_PAYMENT_MEAN": ["mean"], "AMT_PAYMENT_SUM": ["sum"]}
    out = aggregate_by_spec(counted, APPLICANT, spec)
    return out.rename({"loans_SIZE": "loans"}).to_df()


def approx_credit_median(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per applicant, an approximate median credit from a mergeable sketch (cheap for a hot applicant)."""
    prev = read_table(spark, root, "previous_application")
    return prev.groupBy(APPLICANT).agg(
        F.count("AMT_CREDIT").alias("n_values"),
        F.percentile_approx("AMT_CREDIT", 0.5, accuracy).alias("approx_median"),
    )


def approx_distinct_versions(spark: SparkSession, root: str, log2_buckets: int = 14) -> DataFrame:
    """Per loan, an estimate of distinct instalment-calendar versions (within about 1 %).

    The sketch stays as small as the handful of versions that most loans have.
    """
    payments = read_table(spark, root, "installments_payments")
    sketch = F.hll_sketch_agg("NUM_INSTALMENT_VERSION", log2_buckets)
    return payments.groupBy(LOAN).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("approx_versions"))
