"""Each query against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from riskfeat.plans import applicants, drift, features, loans, profiles, repayment, scores, splits
from riskfeat.sources import dictionary
from tests.conftest import assert_frames_match, duck

# (query, reference SQL, sort keys)
CASES = {
    "roc_auc": (scores.roc_auc, scores.EXACT_AUC_SQL, ["MODEL"]),
    "log_loss": (scores.log_loss, scores.LOG_LOSS_SQL, ["MODEL"]),
    "regression_errors": (scores.regression_errors, scores.REGRESSION_ERRORS_SQL, ["MODEL"]),
    "threshold_auc": (scores.threshold_auc, scores.THRESHOLD_AUC_SQL, ["MODEL"]),
    "calibration_curve": (scores.calibration_curve, scores.CALIBRATION_CURVE_SQL, ["MODEL", "bin"]),
    "score_saturation": (scores.score_saturation, scores.SCORE_SATURATION_SQL, ["MODEL"]),
    "joint_score_distribution": (scores.joint_score_distribution, scores.JOINT_SCORE_DISTRIBUTION_SQL, ["x_bin", "y_bin"]),
    "score_blend": (scores.score_blend, scores.SCORE_BLEND_SQL, ["SK_ID_CURR"]),
    "latest_record_per_loan": (
        loans.latest_record_per_loan, loans.LATEST_RECORD_PER_LOAN_SQL,
        ["SK_ID_PREV", "MONTHS_BALANCE", "SK_ID_CURR", "NAME_CONTRACT_STATUS", "SK_DPD", "SK_DPD_DEF", "CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE"],
    ),
    "loan_group_ids": (loans.loan_group_ids, loans.LOAN_GROUP_IDS_SQL, ["SK_ID_PREV", "SK_ID_CURR"]),
    "loan_history_preview": (loans.loan_history_preview, loans.LOAN_HISTORY_PREVIEW_SQL, ["row_no"]),
    "bureau_loan_status_features": (
        features.bureau_loan_status_features, features.BUREAU_LOAN_STATUS_FEATURES_SQL, ["SK_ID_BUREAU"],
    ),
    "installments_features": (features.installments_features, features.INSTALLMENTS_FEATURES_SQL, ["SK_ID_CURR", "feature"]),
    "whole_table_aggregates": (profiles.whole_table_aggregates, profiles.WHOLE_TABLE_AGGREGATES_SQL, ["rows"]),
    "rows_at_extreme": (profiles.rows_at_extreme, profiles.ROWS_AT_EXTREME_SQL, ["SK_ID_CURR"]),
    "sentinel_audit": (profiles.sentinel_audit, profiles.SENTINEL_AUDIT_SQL, ["NAME_CONTRACT_TYPE", "value"]),
    "applications_per_applicant": (
        profiles.applications_per_applicant, profiles.APPLICATIONS_PER_APPLICANT_SQL, ["scope", "n_applications"],
    ),
    "histogram": (profiles.histogram, profiles.HISTOGRAM_SQL, ["bin"]),
    "previous_loan_age_distribution": (
        profiles.previous_loan_age_distribution, profiles.PREVIOUS_LOAN_AGE_DISTRIBUTION_SQL, ["bin"],
    ),
    "loan_owner_check": (profiles.loan_owner_check, profiles.LOAN_OWNER_CHECK_SQL, ["table", "owners"]),
    "occupation_by_income_type": (
        profiles.occupation_by_income_type, profiles.OCCUPATION_BY_INCOME_TYPE_SQL, ["NAME_INCOME_TYPE", "OCCUPATION_TYPE"],
    ),
    "box_statistics": (profiles.box_statistics, profiles.BOX_STATISTICS_SQL, ["TARGET"]),
    "split_comparison": (profiles.split_comparison, profiles.SPLIT_COMPARISON_SQL, ["split"]),
    "numeric_summary": (profiles.numeric_summary, profiles.NUMERIC_SUMMARY_SQL, ["column"]),
    "applicant_split": (splits.applicant_split, profiles.APPLICANT_SPLIT_SQL, ["SK_ID_CURR"]),
    "sparse_column_drop": (profiles.sparse_column_drop, profiles.SPARSE_COLUMN_DROP_SQL, ["column"]),
    "application_category_rules": (
        applicants.application_category_rules, applicants.APPLICATION_CATEGORY_RULES_SQL, ["SK_ID_CURR"],
    ),
    "unpivot_long": (applicants.unpivot_long, applicants.UNPIVOT_LONG_SQL, ["SK_ID_CURR", "variable"]),
    "one_hot_encode": (applicants.one_hot_encode, applicants.ONE_HOT_ENCODE_SQL, ["SK_ID_CURR", "feature"]),
    "mode_impute": (applicants.mode_impute, applicants.MODE_IMPUTE_SQL, ["SK_ID_CURR"]),
    "mean_impute": (applicants.mean_impute, applicants.MEAN_IMPUTE_SQL, ["SK_ID_CURR"]),
    "min_max_scale": (applicants.min_max_scale, applicants.MIN_MAX_SCALE_SQL, ["SK_ID_CURR"]),
    "null_indicators": (applicants.null_indicators, applicants.NULL_INDICATORS_SQL, ["SK_ID_CURR"]),
    "value_frequencies": (profiles.value_frequencies, profiles.VALUE_FREQUENCIES_SQL, ["column", "value"]),
    "label_rate_by_category": (profiles.label_rate_by_category, profiles.LABEL_RATE_BY_CATEGORY_SQL, ["column", "value"]),
    "null_profile": (profiles.null_profile, profiles.NULL_PROFILE_SQL, ["column"]),
    "missingness_map": (profiles.missingness_map, profiles.MISSINGNESS_MAP_SQL, ["bucket", "column"]),
    "co_missingness": (profiles.co_missingness, profiles.CO_MISSINGNESS_SQL, ["a", "b"]),
    "correlation_matrix": (profiles.correlation_matrix, profiles.CORRELATION_MATRIX_SQL, ["a", "b"]),
    "target_correlation_ranking": (
        profiles.target_correlation_ranking, profiles.TARGET_CORRELATION_RANKING_SQL, ["rank"],
    ),
    "unique_key_check": (
        lambda spark, d: profiles.unique_key_check(spark, d, fail=False), profiles.UNIQUE_KEY_CHECK_SQL, ["table"],
    ),
    "kernel_density": (profiles.kernel_density, profiles.KERNEL_DENSITY_SQL, ["TARGET", "point"]),
    "null_category_guard": (
        lambda spark, d: applicants.null_category_guard(spark, d, fail=False), applicants.NULL_CATEGORY_GUARD_SQL,
        ["table", "column"],
    ),
    "column_dictionary": (dictionary.column_dictionary, dictionary.COLUMN_DICTIONARY_SQL, ["Table", "Row"]),
    "null_profile_with_descriptions": (
        profiles.null_profile_with_descriptions, profiles.NULL_PROFILE_WITH_DESCRIPTIONS_SQL, ["column"],
    ),
    "table_shape": (profiles.table_shape, profiles.TABLE_SHAPE_SQL, ["table"]),
    "column_cardinality": (profiles.column_cardinality, profiles.COLUMN_CARDINALITY_SQL, ["table", "column"]),
    "key_coverage_check": (profiles.key_coverage_check, profiles.KEY_COVERAGE_CHECK_SQL, ["child_table", "key_column"]),
    "previous_application_features": (
        features.previous_application_features, features.PREVIOUS_APPLICATION_FEATURES_SQL, ["SK_ID_CURR", "feature"],
    ),
    "bureau_applicant_features": (
        features.bureau_applicant_features, features.BUREAU_APPLICANT_FEATURES_SQL, ["SK_ID_CURR", "feature"],
    ),
    "history_features_combined": (
        features.history_features_combined, features.HISTORY_FEATURES_COMBINED_SQL, ["SK_ID_CURR", "feature"],
    ),
    "pos_cash_features": (features.pos_cash_features, features.POS_CASH_FEATURES_SQL, ["SK_ID_CURR", "feature"]),
    "credit_card_features": (features.credit_card_features, features.CREDIT_CARD_FEATURES_SQL, ["SK_ID_CURR", "feature"]),
    "repayment_behaviour_features": (
        repayment.repayment_behaviour_features, repayment.REPAYMENT_BEHAVIOUR_FEATURES_SQL, ["SK_ID_CURR"],
    ),
    "status_roll_rates": (repayment.status_roll_rates, repayment.STATUS_ROLL_RATES_SQL, ["from_status", "to_status"]),
    "arrears_survival_curves": (
        repayment.arrears_survival_curves, repayment.ARREARS_SURVIVAL_CURVES_SQL, ["NAME_CONTRACT_TYPE", "month"],
    ),
    "history_at_decision": (repayment.history_at_decision, repayment.HISTORY_AT_DECISION_SQL, ["SK_ID_PREV"]),
    "peak_open_credit": (repayment.peak_open_credit, repayment.PEAK_OPEN_CREDIT_SQL, ["SK_ID_CURR"]),
    "applicant_drift_report": (drift.applicant_drift_report, drift.APPLICANT_DRIFT_REPORT_SQL, ["column"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    query, sql, keys = CASES[name]
    data_dir = f"{data_root}/{folder}"
    actual = query(spark, data_dir).toPandas()
    expected = duck(data_dir).execute(sql).df()
    assert_frames_match(actual, expected, keys)
