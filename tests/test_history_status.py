"""Payment punctuality and latest bureau status on small hand-built histories with odd rows."""

import pytest

from foldframe.plans import bureau, previous


@pytest.fixture
def tables(spark, tmp_path):
    # Made-up payment and bureau histories for this test, not real customer records.
    payments = spark.createDataFrame(
        [
            (1, 10, 1, 1, -100, -105, 50.0, 50.0),    # paid 5 days early, in full
            (1, 10, 1, 2, -70, -60, 50.0, 40.0),      # paid 10 days late, 10 short
            (1, 10, 1, 3, -40, None, 50.0, None),     # not paid yet
            (2, 20, 1, 1, -30, -30, None, 10.0),      # paid on the day, amount due unknown
            (3, 30, 1, 1, None, None, None, None),    # nothing known
        ],
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION bigint, NUM_INSTALMENT_NUMBER bigint, "
        "DAYS_INSTALMENT bigint, DAYS_ENTRY_PAYMENT bigint, AMT_INSTALMENT double, AMT_PAYMENT double",
    )
    months = spark.createDataFrame(
        [
            (7, -3, "1"), (7, -3, "1"), (7, -2, "3"), (7, -1, "0"), (7, 0, None),  # copies; NULL latest status
            (8, -5, "C"), (8, -4, "X"),                                          # never in a band
            (9, -1, "5"),                                                        # overdue in its latest month
        ],
        "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string",
    )
    payments.write.parquet(str(tmp_path / "installments_payments.parquet"))
    months.write.parquet(str(tmp_path / "bureau_balance.parquet"))
    return str(tmp_path)


def test_payment_delay(spark, tables):
    rows = {r["SK_ID_PREV"]: r.asDict() for r in previous.installment_payment_delay(spark, tables).collect()}
    assert rows[1] == {"SK_ID_PREV": 1, "INSTALMENTS": 3, "PAID_INSTALMENTS": 2, "LATE_SHARE": 0.5,
                       "DAYS_LATE_MEAN": 5.0, "DAYS_LATE_MAX": 10, "DAYS_EARLY_MEAN": 2.5,
                       "UNDERPAID_SHARE": 0.5, "AMOUNT_SHORT_SUM": 10.0}
    assert rows[2]["LATE_SHARE"] == 0.0 and rows[2]["UNDERPAID_SHARE"] is None and rows[2]["AMOUNT_SHORT_SUM"] == 0.0
    assert rows[3]["PAID_INSTALMENTS"] == 0 and rows[3]["LATE_SHARE"] is None and rows[3]["DAYS_LATE_MAX"] is None


def test_recent_status(spark, tables):
    rows = {r["SK_ID_BUREAU"]: r.asDict() for r in bureau.bureau_balance_recent_status(spark, tables).collect()}
    assert rows[7] == {"SK_ID_BUREAU": 7, "LATEST_MONTH": 0, "LATEST_STATUS": None, "WORST_BAND": 3,
                       "OVERDUE_MONTHS": 2, "MONTHS_SINCE_OVERDUE": 2}
    assert rows[8] == {"SK_ID_BUREAU": 8, "LATEST_MONTH": -4, "LATEST_STATUS": "X", "WORST_BAND": None,
                       "OVERDUE_MONTHS": 0, "MONTHS_SINCE_OVERDUE": None}
    assert rows[9]["MONTHS_SINCE_OVERDUE"] == 0 and rows[9]["WORST_BAND"] == 5


def test_card_utilisation_edges(spark, tmp_path):
    # Made-up card snapshots for this test.
    cards = spark.createDataFrame(
        [
            (5, 1, -2, 50.0, 100.0), (5, 1, -2, 50.0, 100.0),  # a copied month counts once
            (5, 1, -1, 150.0, 100.0),                         # over the limit
            (5, 1, 0, 10.0, 0.0),                             # no limit: no utilisation
            (6, 2, 0, None, None),
        ],
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE bigint, AMT_BALANCE double, AMT_CREDIT_LIMIT_ACTUAL double",
    )
    cards.write.parquet(str(tmp_path / "credit_card_balance.parquet"))
    rows = {r["SK_ID_PREV"]: r.asDict() for r in previous.credit_card_utilisation(spark, str(tmp_path)).collect()}
    assert rows[5] == {"SK_ID_PREV": 5, "MONTHS": 3, "UTILISATION_MEAN": 1.0, "UTILISATION_MAX": 1.5,
                       "MONTHS_OVER_LIMIT": 1}
    assert rows[6] == {"SK_ID_PREV": 6, "MONTHS": 1, "UTILISATION_MEAN": None, "UTILISATION_MAX": None,
                       "MONTHS_OVER_LIMIT": 0}


def test_applicant_ratio_edges(spark, monkeypatch):
    from foldframe.plans import applicants

    # Made-up applicants for this test.
    rows = [
        (1, 0, 100.0, 300.0, 10.0, 250.0, -1000, -10000),
        (2, None, 0.0, 300.0, 10.0, 0.0, 365243, -20000),  # zero income and goods price; not employed
        (3, 1, None, None, None, None, None, 0),
    ]
    df = spark.createDataFrame(rows, "SK_ID_CURR bigint, TARGET bigint, AMT_INCOME_TOTAL double, AMT_CREDIT double, "
                                     "AMT_ANNUITY double, AMT_GOODS_PRICE double, DAYS_EMPLOYED bigint, DAYS_BIRTH bigint")
    monkeypatch.setattr(applicants, "stacked_applicants", lambda spark, root: df)
    out = {r["SK_ID_CURR"]: r.asDict() for r in applicants.applicant_ratios(spark, "unused").collect()}
    assert out[1] == {"SK_ID_CURR": 1, "TARGET": 0, "CREDIT_TO_INCOME": 3.0, "ANNUITY_TO_INCOME": 0.1,
                      "CREDIT_TO_GOODS": 1.2, "ANNUITY_TO_CREDIT": 10.0 / 300.0, "EMPLOYED_TO_AGE": 0.1,
                      "NOT_EMPLOYED": False}
    assert out[2]["CREDIT_TO_INCOME"] is None and out[2]["CREDIT_TO_GOODS"] is None
    assert out[2]["EMPLOYED_TO_AGE"] is None and out[2]["NOT_EMPLOYED"] is True
    assert out[3]["EMPLOYED_TO_AGE"] is None and out[3]["NOT_EMPLOYED"] is None


def test_an_instalment_paid_in_two_halves_is_one_instalment(spark, tmp_path):
    # Made-up payments for this test.
    spark.createDataFrame(
        [(1, 9, 1, 1, -30, -31, 100.1, 50.05), (1, 9, 1, 1, -30, -30, 100.1, 50.05)],
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION bigint, NUM_INSTALMENT_NUMBER bigint, "
        "DAYS_INSTALMENT bigint, DAYS_ENTRY_PAYMENT bigint, AMT_INSTALMENT double, AMT_PAYMENT double",
    ).write.parquet(str(tmp_path / "installments_payments.parquet"))
    row = previous.installment_payment_delay(spark, str(tmp_path)).first()
    assert (row.INSTALMENTS, row.LATE_SHARE, row.UNDERPAID_SHARE, row.AMOUNT_SHORT_SUM) == (1, 0.0, 0.0, 0.0)
