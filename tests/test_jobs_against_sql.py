"""Tests that every job expressible in SQL matches its DuckDB reference query on standard and edge-case data."""

import pytest

from tests.support import assert_same_table, run_sql
from treewright.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    monitoring,
    monitoring_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
)
from treewright.streaming import jobs as streams
from treewright.streaming import jobs_sql as streams_sql

STATEMENTS = {
    preparation.load_labelled_files: preparation_sql.PARSED_CSV_LINES,
    preparation.bind_message_fields: preparation_sql.MESSAGE_FIELDS,
    preparation.infer_message_schema: preparation_sql.MESSAGE_SCHEMA,
    preparation.clean_labels: preparation_sql.CLEAN_LABELS,
    preparation.label_distribution: preparation_sql.LABEL_DISTRIBUTION,
    features.category_vocabulary: features_sql.CATEGORY_VOCABULARY,
    features.index_categories: features_sql.CATEGORY_INDEXES,
    features.one_hot_channel: features_sql.ONE_HOT_CHANNEL,
    features.impute_mean: features_sql.IMPUTED_NUMBERS,
    features.assemble_numbers: features_sql.ASSEMBLED_NUMBERS,
    features.feature_layout: features_sql.FEATURE_LAYOUT,
    features.request_feature_vectors: features_sql.REQUEST_FEATURE_VECTORS,
    features.probe_feature_vectors: features_sql.PROBE_FEATURE_VECTORS,
    scoring.score_requests_gbt: scoring_sql.REQUEST_SCORES,
    scoring.score_probes_newton: scoring_sql.PROBE_SCORES,
    scoring.score_large_ensemble: scoring_sql.LARGE_ENSEMBLE_SCORES,
    scoring.score_with_class_mapping: scoring_sql.CODED_SCORES,
    scoring.score_raw_messages: scoring_sql.MESSAGE_SCORES,
    scoring.score_by_release: scoring_sql.SCORES_BY_RELEASE,
    scoring.merge_new_scores: scoring_sql.MERGED_SCORES,
    scoring.backfill_daily_scores: scoring_sql.DAILY_SCORE_SUMMARY,
    scoring.treated_inputs: scoring_sql.PREPROCESSED_INPUTS,
    scoring.rule_tree_scores: scoring_sql.RULE_TREE_SCORES,
    scoring.binary_tree_leaves: scoring_sql.BINARY_TREE_LEAVES,
    scoring.float_narrowing_effect: scoring_sql.FLOAT32_DIFFERENCES,
    scoring.node_traffic: scoring_sql.NODE_VISIT_COUNTS,
    evaluation.prediction_preview: evaluation_sql.PREDICTION_PREVIEW,
    evaluation.roc_auc_exact: evaluation_sql.EXACT_ROC_AUC,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.auc_by_merchant: evaluation_sql.AUC_BY_MERCHANT,
    evaluation.confusion_summary: evaluation_sql.CONFUSION_SUMMARY,
    evaluation.feature_auc: evaluation_sql.FEATURE_AUCS,
    evaluation.auc_by_tree_count: evaluation_sql.AUC_BY_TREE_COUNT,
    evaluation.missing_field_auc: evaluation_sql.INPUT_ABLATION_AUCS,
    evaluation.model_leaderboard: evaluation_sql.MODEL_LEADERBOARD,
    monitoring.unseen_categories: monitoring_sql.UNSEEN_CATEGORIES,
    monitoring.daily_input_health: monitoring_sql.DAILY_INPUT_HEALTH,
    monitoring.champion_challenger: monitoring_sql.CHAMPION_CHALLENGER,
    monitoring.top_requests_per_merchant: monitoring_sql.TOP_REQUESTS_PER_MERCHANT,
    streams.stream_score_requests: streams_sql.TIMED_REQUEST_SCORES,
    streams.stream_hourly_predictions: streams_sql.HOURLY_PREDICTIONS,
    streams.stream_latest_scores: streams_sql.LATEST_SCORES,
    streams.stream_score_messages: streams_sql.DAILY_MESSAGE_COUNTS,
    streams.stream_feature_statistics: streams_sql.FEATURE_STATISTICS,
}


@pytest.mark.slow
@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_table(job(spark, data_dir), run_sql(STATEMENTS[job], data_dir))


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql_on_edge_case_data(spark, awkward_dir, job):
    assert_same_table(job(spark, awkward_dir), run_sql(STATEMENTS[job], awkward_dir))
