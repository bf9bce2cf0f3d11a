"""Data-dependent feature tables against SQL generated from the data's own distinct values.

The SQL here is written independently of the library's rule engine: dummy columns come from
DuckDB's DISTINCT over the raw tables and every aggregate is spelt out per column.
"""

import pytest

from foldframe.plans import applicants, bureau, previous
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def nn(c):
    """DuckDB: a double column with NaN read as NULL."""
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def duck_named(folder, sql):
    """Run SQL whose output columns are aliased AS <name>; names may differ only in case."""
    import re

    names = []

    def alias(m):
        names.append(m.group(1).replace('""', '"'))
        return f"AS c{len(names) - 1}"

    text = re.sub(r'AS "((?:[^"]|"")*)"', alias, sql)
    out = duck(folder, text)
    rename = {f"c{i}": n for i, n in enumerate(names)}
    out.columns = [rename.get(c, c) for c in out.columns]
    return out


def levels(folder, table, column):
    rows = duck(folder, f"SELECT DISTINCT {column} AS v FROM {table} WHERE {column} IS NOT NULL")
    return sorted(rows["v"].tolist())


def lit(v):
    return "'" + v.replace("'", "''") + "'"


def q(name):
    return '"' + name.replace('"', '""') + '"'


@pytest.mark.parametrize("scale", SCALES)
def test_bureau_balance_features(spark, scale):
    folder = data_dir(scale)
    exprs = ["SK_ID_BUREAU", "min(MONTHS_BALANCE) AS MONTHS_BALANCE_MIN", "max(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX",
             "CAST(count(*) AS BIGINT) AS MONTHS_BALANCE_SIZE"]
    for v in levels(folder, "bureau_balance", "STATUS") + [None]:
        cond = "STATUS IS NULL" if v is None else f"STATUS IS NOT DISTINCT FROM {lit(v)}"
        name = f"STATUS_{'nan' if v is None else v}"
        exprs += [f"coalesce(bool_or({cond}), false) AS {q(name + '_ANY')}",
                  f"CAST(count_if({cond}) AS BIGINT) AS {q(name + '_SUM')}"]
    expected = duck_named(folder, f"SELECT {', '.join(exprs)} FROM bureau_balance GROUP BY SK_ID_BUREAU")
    actual = bureau.bureau_balance_features(spark, folder)
    assert sorted(actual.columns) == sorted(expected.columns)
    assert_same_rows(actual.toPandas(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_bureau_features_two_levels(spark, scale):
    folder = data_dir(scale)
    statuses = levels(folder, "bureau_balance", "STATUS") + [None]
    bb = ["SK_ID_BUREAU", "min(MONTHS_BALANCE) AS mn", "max(MONTHS_BALANCE) AS mx", "count(*) AS sz"]
    outer = ["b.SK_ID_CURR", "min(bb.mn) AS MONTHS_BALANCE_MIN_MIN", "max(bb.mx) AS MONTHS_BALANCE_MAX_MAX",
             "CAST(count(*) AS BIGINT) AS MONTHS_BALANCE_SIZE_SIZE"]
    for i, v in enumerate(statuses):
        cond = "STATUS IS NULL" if v is None else f"STATUS IS NOT DISTINCT FROM {lit(v)}"
        name = f"STATUS_{'nan' if v is None else v}"
        bb += [f"bool_or({cond}) AS a{i}", f"count_if({cond}) AS s{i}"]
        outer += [f"coalesce(bool_or(bb.a{i}), false) AS {q(name + '_ANY_ANY')}",
                  f"CAST(coalesce(sum(bb.s{i}), 0) AS BIGINT) AS {q(name + '_SUM_SUM')}"]
    outer += [f"avg({c}) AS {c}_MEAN" for c in ("DAYS_CREDIT", "DAYS_CREDIT_ENDDATE")]
    outer += [f"avg({nn('AMT_CREDIT_SUM_LIMIT')}) AS AMT_CREDIT_SUM_LIMIT_MEAN"]
    outer += [f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}_SUM" for c in ("CREDIT_DAY_OVERDUE", "CNT_CREDIT_PROLONG")]
    for col in ("CREDIT_ACTIVE", "CREDIT_CURRENCY", "CREDIT_TYPE"):
        for v in levels(folder, "bureau", col) + [None]:
            cond = f"{col} IS NULL" if v is None else f"{col} IS NOT DISTINCT FROM {lit(v)}"
            name = f"{col}_{'nan' if v is None else v}"
            outer += [f"coalesce(bool_or({cond}), false) AS {q(name + '_ANY')}",
                      f"CAST(count_if({cond}) AS BIGINT) AS {q(name + '_SUM')}"]
    for c in ("AMT_ANNUITY", "AMT_CREDIT_MAX_OVERDUE", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_OVERDUE"):
        outer += [f"CAST(coalesce(sum({nn(c)}), 0) AS DOUBLE) AS {c}_SUM", f"avg({nn(c)}) AS {c}_MEAN"]
    sql = (f"WITH bb AS (SELECT {', '.join(bb)} FROM bureau_balance GROUP BY SK_ID_BUREAU) "
           f"SELECT {', '.join(outer)} FROM bureau b LEFT JOIN bb ON b.SK_ID_BUREAU = bb.SK_ID_BUREAU "
           f"WHERE b.SK_ID_CURR IS NOT NULL GROUP BY b.SK_ID_CURR")
    expected = duck_named(folder, sql)
    actual = bureau.bureau_features(spark, folder)
    assert sorted(actual.columns) == sorted(expected.columns)
    assert_same_rows(actual.toPandas(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_pos_cash_features(spark, scale):
    folder = data_dir(scale)
    exprs = ["SK_ID_PREV", "min(MONTHS_BALANCE) AS MONTHS_BALANCE_MIN", "max(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX",
             "CAST(count(*) AS BIGINT) AS MONTHS_BALANCE_SIZE"]
    for c in ("CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE"):
        exprs += [f"min({nn(c)}) AS {c}_MIN", f"max({nn(c)}) AS {c}_MAX", f"avg({nn(c)}) AS {c}_MEAN"]
    for c in ("SK_DPD", "SK_DPD_DEF"):
        exprs += [f"avg({c}) AS {c}_MEAN", f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}_SUM"]
    for v in levels(folder, "pos_cash_balance", "NAME_CONTRACT_STATUS") + [None]:
        cond = "NAME_CONTRACT_STATUS IS NULL" if v is None else f"NAME_CONTRACT_STATUS IS NOT DISTINCT FROM {lit(v)}"
        name = f"NAME_CONTRACT_STATUS_{'nan' if v is None else v}"
        exprs += [f"coalesce(bool_or({cond}), false) AS {q(name + '_ANY')}",
                  f"CAST(count_if({cond}) AS BIGINT) AS {q(name + '_SUM')}"]
    expected = duck_named(folder, f"SELECT {', '.join(exprs)} FROM pos_cash_balance WHERE SK_ID_PREV IS NOT NULL GROUP BY SK_ID_PREV")
    actual = previous.pos_cash_features(spark, folder)
    assert sorted(actual.columns) == sorted(expected.columns)
    assert_same_rows(actual.toPandas(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_credit_card_features(spark, scale):
    folder = data_dir(scale)
    counts = ["CNT_INSTALMENT_MATURE_CUM", "CNT_DRAWINGS_OTHER_CURRENT", "CNT_DRAWINGS_ATM_CURRENT",
              "CNT_DRAWINGS_POS_CURRENT", "CNT_DRAWINGS_CURRENT"]
    longs = {"MONTHS_BALANCE", "CNT_DRAWINGS_CURRENT", "SK_DPD", "SK_DPD_DEF"}
    cols = ["MONTHS_BALANCE", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "AMT_DRAWINGS_ATM_CURRENT",
            "AMT_DRAWINGS_CURRENT", "AMT_DRAWINGS_POS_CURRENT", "AMT_INST_MIN_REGULARITY", "AMT_PAYMENT_CURRENT",
            "AMT_TOTAL_RECEIVABLE", "CNT_DRAWINGS_ATM_CURRENT", "CNT_DRAWINGS_CURRENT", "CNT_DRAWINGS_OTHER_CURRENT",
            "CNT_DRAWINGS_POS_CURRENT", "CNT_INSTALMENT_MATURE_CUM", "SK_DPD", "SK_DPD_DEF"]
    exprs = ["SK_ID_PREV"]
    for c in cols:
        v = c if c in longs else nn(c)
        kind = "BIGINT" if c in longs else "DOUBLE"
        if c not in counts:
            exprs.append(f"avg({v}) AS {c}_MEAN")
        exprs.append(f"CAST(coalesce(sum({v}), 0) AS {kind}) AS {c}_SUM")
    for v in levels(folder, "credit_card_balance", "NAME_CONTRACT_STATUS") + [None]:
        cond = "NAME_CONTRACT_STATUS IS NULL" if v is None else f"NAME_CONTRACT_STATUS IS NOT DISTINCT FROM {lit(v)}"
        name = f"NAME_CONTRACT_STATUS_{'nan' if v is None else v}"
        exprs += [f"avg(CAST({cond} AS DOUBLE)) AS {q(name + '_MEAN')}",
                  f"CAST(count_if({cond}) AS BIGINT) AS {q(name + '_SUM')}"]
    expected = duck_named(folder, f"SELECT {', '.join(exprs)} FROM credit_card_balance WHERE SK_ID_PREV IS NOT NULL GROUP BY SK_ID_PREV")
    actual = previous.credit_card_features(spark, folder)
    assert sorted(actual.columns) == sorted(expected.columns)
    assert_same_rows(actual.toPandas(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_one_hot_bureau(spark, scale):
    folder = data_dir(scale)
    keep = ["SK_ID_BUREAU", "SK_ID_CURR", "DAYS_CREDIT", "CREDIT_DAY_OVERDUE", "DAYS_CREDIT_ENDDATE",
            "DAYS_ENDDATE_FACT", nn("AMT_CREDIT_MAX_OVERDUE") + " AS AMT_CREDIT_MAX_OVERDUE", "CNT_CREDIT_PROLONG",
            nn("AMT_CREDIT_SUM") + " AS AMT_CREDIT_SUM", nn("AMT_CREDIT_SUM_DEBT") + " AS AMT_CREDIT_SUM_DEBT",
            nn("AMT_CREDIT_SUM_LIMIT") + " AS AMT_CREDIT_SUM_LIMIT",
            nn("AMT_CREDIT_SUM_OVERDUE") + " AS AMT_CREDIT_SUM_OVERDUE", "DAYS_CREDIT_UPDATE",
            nn("AMT_ANNUITY") + " AS AMT_ANNUITY"]
    for with_nan, fn in ((True, bureau.one_hot_bureau), (False, bureau.one_hot_no_null_bureau)):
        exprs = list(keep)
        for col in ("CREDIT_ACTIVE", "CREDIT_CURRENCY", "CREDIT_TYPE"):
            for v in levels(folder, "bureau", col):
                exprs.append(f"coalesce({col} = {lit(v)}, false) AS {q(col + '_' + v)}")
            if with_nan:
                exprs.append(f"{col} IS NULL AS {q(col + '_nan')}")
        expected = duck_named(folder, f"SELECT {', '.join(exprs)} FROM bureau")
        actual = fn(spark, folder)
        assert sorted(actual.columns) == sorted(expected.columns)
        assert_same_rows(actual.toPandas(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_applicant_features_one_true_dummy_per_column(spark, scale):
    folder = data_dir(scale)
    df = applicants.applicant_features(spark, folder)
    text = [f.name for f in applicants.stacked_applicants(spark, folder).schema.fields if f.dataType.typeName() == "string"]
    pdf = df.toPandas()
    assert len(pdf) == int(duck(folder, "SELECT (SELECT count(*) FROM application_train) + "
                                        "(SELECT count(*) FROM application_test) AS n")["n"][0])
    for col in text:
        vals = duck(folder, f"SELECT DISTINCT {col} AS v FROM (SELECT {col} FROM application_train UNION ALL "
                            f"SELECT {col} FROM application_test) WHERE {col} IS NOT NULL")["v"].tolist()
        dummies = [f"{col}_{v}" for v in vals] + [f"{col}_nan"]
        assert set(dummies) <= set(pdf.columns), col
        assert (pdf[dummies].sum(axis=1) == 1).all(), col
    assert not set(text) & set(pdf.columns)


@pytest.mark.parametrize("scale", SCALES)
def test_encode_with_fitted_vocabulary(spark, scale):
    folder = data_dir(scale)
    out = applicants.encode_with_fitted_vocabulary(spark, folder).toPandas()
    test_rows = duck(folder, "SELECT * FROM application_test")
    text = [c for c in test_rows.columns if test_rows[c].dtype == object and c != "SK_ID_CURR"]
    unseen = {}
    for col in text:
        vocab = set(duck(folder, f"SELECT DISTINCT {col} AS v FROM application_train WHERE {col} IS NOT NULL")["v"])
        assert {f"{col}_{v}" for v in vocab} | {f"{col}_nan"} <= set(out.columns)
        for key, v in zip(test_rows["SK_ID_CURR"], test_rows[col]):
            unseen[key] = unseen.get(key, 0) + (1 if (v is not None and v == v and v not in vocab) else 0)
    got = dict(zip(out["SK_ID_CURR"], out["unseen_values"]))
    assert got == unseen


PREV_TEXT = ["NAME_CONTRACT_TYPE", "NAME_CASH_LOAN_PURPOSE", "NAME_CONTRACT_STATUS", "NAME_PAYMENT_TYPE",
             "CODE_REJECT_REASON", "NAME_CLIENT_TYPE", "CHANNEL_TYPE", "NAME_YIELD_GROUP"]
DAYS = ["DAYS_DECISION", "DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION", "DAYS_LAST_DUE",
        "DAYS_TERMINATION"]


@pytest.mark.parametrize("scale", SCALES)
def test_previous_application_core_features(spark, scale):
    folder = data_dir(scale)
    exprs = ["SK_ID_CURR"]
    for c in ("AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT", "AMT_GOODS_PRICE"):
        exprs += [f"avg({nn(c)}) AS {c}_MEAN", f"median({nn(c)}) AS {c}_MEDIAN"]
    for new, rate in (("WEIGHTED_RATE_DOWN", "RATE_DOWN_PAYMENT"), ("WEIGHTED_RATE_INTEREST_PRIMARY", "RATE_INTEREST_PRIMARY"),
                      ("WEIGHTED_RATE_INTEREST_PRIVILEGED", "RATE_INTEREST_PRIVILEGED")):
        w = f"({nn(rate)} * {nn('AMT_CREDIT')})"
        exprs += [f"avg({w}) AS {new}_MEAN", f"median({w}) AS {new}_MEDIAN"]
    exprs += [f"avg({c}) AS {c}_MEAN" for c in DAYS]
    exprs += ["avg(NFLAG_INSURED_ON_APPROVAL) AS NFLAG_INSURED_ON_APPROVAL_MEAN",
              "coalesce(bool_or(NFLAG_INSURED_ON_APPROVAL <> 0), false) AS NFLAG_INSURED_ON_APPROVAL_ANY",
              "CAST(coalesce(sum(NFLAG_INSURED_ON_APPROVAL), 0) AS BIGINT) AS NFLAG_INSURED_ON_APPROVAL_SUM",
              "min(SELLERPLACE_AREA) AS SELLERPLACE_AREA_MIN", "max(SELLERPLACE_AREA) AS SELLERPLACE_AREA_MAX",
              f"min({nn('CNT_PAYMENT')}) AS CNT_PAYMENT_MIN", f"max({nn('CNT_PAYMENT')}) AS CNT_PAYMENT_MAX",
              f"avg({nn('CNT_PAYMENT')}) AS CNT_PAYMENT_MEAN"]
    for col in PREV_TEXT:
        for v in levels(folder, "previous_application", col) + [None]:
            cond = f"{col} IS NULL" if v is None else f"{col} IS NOT DISTINCT FROM {lit(v)}"
            exprs.append(f"coalesce(bool_or({cond}), false) AS {q(col + '_' + ('nan' if v is None else v) + '_ANY')}")
    expected = duck_named(folder, f"SELECT {', '.join(exprs)} FROM previous_application GROUP BY SK_ID_CURR")
    actual = previous.previous_application_core_features(spark, folder)
    assert sorted(actual.columns) == sorted(expected.columns)
    assert_same_rows(actual.toPandas(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_previous_history_rollup_listed_columns(spark, scale):
    folder = data_dir(scale)
    sql = f"""
    WITH inst AS (
      SELECT SK_ID_PREV, avg({nn('AMT_PAYMENT')}) AS pm, coalesce(sum({nn('AMT_PAYMENT')}), 0) AS ps,
             coalesce(sum({nn('AMT_INSTALMENT')}), 0) AS isum, count(DISTINCT NUM_INSTALMENT_VERSION) AS nv,
             max(DAYS_ENTRY_PAYMENT) AS dmax
      FROM installments_payments GROUP BY SK_ID_PREV),
    pos AS (
      SELECT SK_ID_PREV, count(*) AS sz, coalesce(sum(SK_DPD), 0) AS dsum, avg(SK_DPD) AS dmean,
             coalesce(bool_or(NAME_CONTRACT_STATUS IS NULL), false) AS nanany
      FROM pos_cash_balance WHERE SK_ID_PREV IS NOT NULL GROUP BY SK_ID_PREV),
    card AS (
      SELECT SK_ID_PREV, coalesce(sum(SK_DPD), 0) AS dsum, avg(SK_DPD) AS dmean,
             avg({nn('AMT_BALANCE')}) AS bmean, coalesce(sum({nn('AMT_BALANCE')}), 0) AS bsum
      FROM credit_card_balance GROUP BY SK_ID_PREV)
    SELECT p.SK_ID_CURR,
      CAST(coalesce(sum(inst.ps), 0) AS DOUBLE) AS AMT_PAYMENT_SUM_SUM, avg(inst.pm) AS AMT_PAYMENT_MEAN_MEAN,
      CAST(coalesce(sum(inst.isum), 0) AS DOUBLE) AS AMT_INSTALMENT_SUM_SUM,
      avg(inst.nv) AS NUM_INSTALMENT_VERSION_NUNIQUE_MEAN, median(inst.nv) AS NUM_INSTALMENT_VERSION_NUNIQUE_MEDIAN,
      avg(inst.dmax) AS DAYS_ENTRY_PAYMENT_MAX_MEAN, median(inst.dmax) AS DAYS_ENTRY_PAYMENT_MAX_MEDIAN,
      avg(pos.sz) AS MONTHS_BALANCE_SIZE_MEAN, median(pos.sz) AS MONTHS_BALANCE_SIZE_MEDIAN,
      CAST(coalesce(sum(pos.dsum), 0) AS BIGINT) AS SK_DPD_SUM_SUM, avg(pos.dmean) AS SK_DPD_MEAN_MEAN,
      CAST(coalesce(sum(card.dsum), 0) AS BIGINT) AS SK_DPD_SUM_CC_SUM, avg(card.dmean) AS SK_DPD_MEAN_CC_MEAN,
      avg(card.bmean) AS AMT_BALANCE_MEAN_MEAN, CAST(coalesce(sum(card.bsum), 0) AS DOUBLE) AS AMT_BALANCE_SUM_SUM,
      avg(CAST(pos.nanany AS DOUBLE)) AS NAME_CONTRACT_STATUS_nan_ANY_MEAN,
      median(CAST(pos.nanany AS DOUBLE)) AS NAME_CONTRACT_STATUS_nan_ANY_MEDIAN
    FROM previous_application p
    LEFT JOIN inst ON p.SK_ID_PREV = inst.SK_ID_PREV
    LEFT JOIN pos ON p.SK_ID_PREV = pos.SK_ID_PREV
    LEFT JOIN card ON p.SK_ID_PREV = card.SK_ID_PREV
    GROUP BY p.SK_ID_CURR"""
    expected = duck(folder, sql)
    actual = previous.previous_history_rollup(spark, folder).toPandas()
    assert_same_rows(actual, expected)
