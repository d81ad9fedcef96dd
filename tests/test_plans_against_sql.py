"""Compare each deterministic plan with its DuckDB reference query on recorded and synthetic data."""

import pytest

from tests.checks import assert_same_rows, run_query
from turnout.plans import (
    evaluation,
    evaluation_sql,
    ingestion,
    ingestion_sql,
    inspection,
    inspection_sql,
    live_scoring,
    live_scoring_sql,
    online_learning,
    online_learning_sql,
    preparation,
    preparation_sql,
    upkeep,
    upkeep_sql,
)

SQL_BY_PLAN = {
    ingestion.publish_feed: ingestion_sql.PUBLISHED_FRAMES,
    ingestion.archive_stream: ingestion_sql.ARCHIVED_DOCUMENTS,
    ingestion.archive_resume_from_commits: ingestion_sql.ARCHIVED_AFTER_RESUME,
    ingestion.quarantine_bad_records: ingestion_sql.QUARANTINED_RECORDS,
    ingestion.upsert_current_rsvps: ingestion_sql.CURRENT_REPLIES,
    ingestion.batch_offset_ranges: ingestion_sql.OFFSET_RANGES,
    ingestion.consumer_lag: ingestion_sql.CONSUMER_LAG,
    upkeep.republish_lost_frames: upkeep_sql.LOST_FRAMES,
    upkeep.archive_reconcile: upkeep_sql.RECONCILED_MESSAGES,
    upkeep.archive_backfill: upkeep_sql.BACKFILLED_DOCUMENTS,
    upkeep.compact_documents: upkeep_sql.DISTINCT_DOCUMENTS,
    upkeep.documents_to_table: upkeep_sql.TYPED_DOCUMENTS,
    inspection.parse_messages: inspection_sql.FLAT_MESSAGES,
    inspection.null_filter_comparison: inspection_sql.NULL_FILTER_COUNTS,
    inspection.declared_schema_audit: inspection_sql.DECLARED_TYPE_AUDIT,
    inspection.infer_document_schema: inspection_sql.INFERRED_FIELD_TYPES,
    inspection.schema_drift: inspection_sql.FIELD_DRIFT,
    inspection.preview_documents: inspection_sql.DOCUMENT_PREVIEWS,
    preparation.training_examples: preparation_sql.LABELLED_EXAMPLES,
    preparation.keyed_split: preparation_sql.SPLIT_BY_REPLY_ID,
    preparation.label_rule_comparison: preparation_sql.LABELS_BY_RESPONSE,
    preparation.changed_replies: preparation_sql.RESPONSE_CHANGES,
    preparation.feature_summary: preparation_sql.FEATURE_SUMMARY,
    preparation.feature_drift: preparation_sql.LOCATION_DRIFT,
    evaluation.score_archive: evaluation_sql.ARCHIVE_SCORES,
    evaluation.model_save_load: evaluation_sql.PREDICTION_SUMMARY,
    evaluation.model_auc: evaluation_sql.AREA_UNDER_ROC,
    evaluation.model_area_under_pr: evaluation_sql.AREA_UNDER_PR,
    evaluation.model_confusion: evaluation_sql.CONFUSION,
    evaluation.calibration_bins: evaluation_sql.CALIBRATION_BINS,
    evaluation.deployed_model_daily_quality: evaluation_sql.ACTIVE_MODEL_DAILY_METRICS,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.auc_by_country: evaluation_sql.AREA_UNDER_ROC_BY_COUNTRY,
    live_scoring.score_stream: live_scoring_sql.STREAM_SCORES,
    live_scoring.score_stream_as_declared: live_scoring_sql.SCORES_OF_INTEGER_RESPONSES,
    live_scoring.evaluate_stream_scores: live_scoring_sql.SCORES_BY_LABEL_RULE,
    live_scoring.score_stream_model_swap: live_scoring_sql.SCORES_ACROSS_SWAP,
    live_scoring.shadow_score_stream: live_scoring_sql.DISAGREEMENTS,
    live_scoring.stream_score_monitor: live_scoring_sql.WINDOW_TOTALS,
    live_scoring.stream_city_scores: live_scoring_sql.CITY_TOTALS,
    live_scoring.shared_log_consumers: live_scoring_sql.WRITTEN_PER_PARTITION,
    online_learning.online_scaled_restart: online_learning_sql.SCALED_WEIGHTS,
    online_learning.online_record_predictions: online_learning_sql.SCALED_PREDICTIONS,
    online_learning.online_warm_start: online_learning_sql.WARM_STARTED_WEIGHTS,
    online_learning.preview_stream_batches: online_learning_sql.BATCH_PREVIEWS,
}


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(run_plan, data_dir, plan):
    columns, expected = run_query(data_dir, SQL_BY_PLAN[plan])
    result_df = run_plan(plan, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)
