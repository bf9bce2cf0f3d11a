"""Every query with reference SQL returns exactly what the SQL computes, on clean and odd data."""

import pytest

from foldframe.plans import applicants, bureau, diagnostics, features, previous, reports, timeline
from foldframe.plans.sql import reference_sql
from foldframe.sources import ingest
from foldframe.streaming import installment_stream
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

QUERIES = {
    "scan_previous_application": ingest.scan_previous_application,
    "class_counts": applicants.class_counts,
    "split_labeled": applicants.split_labeled,
    "column_kinds": applicants.column_kinds,
    "column_means_applicants": applicants.column_means_applicants,
    "bureau_status_counts": bureau.bureau_status_counts,
    "card_status_shares": previous.card_status_shares,
    "bureau_count_join": bureau.bureau_count_join,
    "encode_nullable_flags": bureau.encode_nullable_flags,
    "weighted_rates": previous.weighted_rates,
    "suffix_collisions": previous.suffix_collisions,
    "payment_mean_of_means": previous.payment_mean_of_means,
    "previous_application_stats": previous.previous_application_stats,
    "installment_features": previous.installment_features,
    "applicant_history_counts": diagnostics.applicant_history_counts,
    "orphan_history_rows": diagnostics.orphan_history_rows,
    "category_vocabulary": diagnostics.category_vocabulary,
    "root_join_suffixes": features.root_join_suffixes,
    "ext_source_auc": reports.ext_source_auc,
    "ext_source_report": reports.ext_source_report,
    "joined_bureau_features_imputed": bureau.joined_bureau_features_imputed,
    "approx_distinct_versions": previous.approx_distinct_versions,
    "delinquency_roll_rates": bureau.delinquency_roll_rates,
    "installment_payment_delay": previous.installment_payment_delay,
    "bureau_balance_recent_status": bureau.bureau_balance_recent_status,
    "applicant_payment_behaviour": previous.applicant_payment_behaviour,
    "applicant_ratios": applicants.applicant_ratios,
    "credit_card_utilisation": previous.credit_card_utilisation,
    "bureau_debt_load": bureau.bureau_debt_load,
    "previous_decision_history": previous.previous_decision_history,
    "monthly_history": timeline.monthly_history,
    "history_at_decision": timeline.history_at_decision,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    expected = duck(folder, reference_sql(name))
    actual_df = QUERIES[name](spark, folder)
    assert actual_df.columns == list(expected.columns)
    assert_same_rows(actual_df.toPandas(), expected)


def test_installment_stream_matches_batch_sql(spark):
    folder = data_dir("odd")
    expected = duck(folder, reference_sql("installment_features"))
    actual = installment_stream.installment_stream_upsert(spark, folder)
    assert sorted(actual.columns) == sorted(expected.columns)
    assert_same_rows(actual.toPandas(), expected)
