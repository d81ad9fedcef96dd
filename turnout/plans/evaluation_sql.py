"""DuckDB reference queries for the evaluation plans."""

from turnout.plans.common_sql import (
    CURRENT_MODEL,
    EXAMPLES_CTE,
    REPLY_DAY,
    SCORE_COLUMNS,
    log_loss,
    rank_sum_auc,
)

_ALL_MODEL_SCORES_CTE = (
    f"{EXAMPLES_CTE}, scored AS (SELECT *, {SCORE_COLUMNS} FROM examples, saved_models)"
)
_CURRENT_MODEL_SCORES_CTE = f"""
    {EXAMPLES_CTE}, scored AS (SELECT *, {SCORE_COLUMNS} FROM examples, {CURRENT_MODEL})"""

_CONFUSION_COUNTS = """
    count(*) FILTER (prediction = 1 AND label = 1) AS true_pos,
    count(*) FILTER (prediction = 1 AND label = 0) AS false_pos,
    count(*) FILTER (prediction = 0 AND label = 0) AS true_neg,
    count(*) FILTER (prediction = 0 AND label = 1) AS false_neg"""

ARCHIVE_SCORES = f"""
    WITH {_CURRENT_MODEL_SCORES_CTE}
    SELECT archive_id, group_city, group_lat, group_lon, label, margin, probability, prediction
    FROM scored"""

PREDICTION_SUMMARY = f"""
    WITH {_ALL_MODEL_SCORES_CTE}
    SELECT model_id, m.coef_lat, m.coef_lon, m.intercept, m.threshold, count(label) AS n_examples,
        count(*) FILTER (prediction = 1) AS n_predicted_yes, avg(probability) AS mean_probability
    FROM saved_models AS m LEFT JOIN scored USING (model_id) GROUP BY ALL"""

AREA_UNDER_ROC = f"""
    WITH {_ALL_MODEL_SCORES_CTE}
    SELECT model_id, 'areaUnderROC' AS metric_name, true AS larger_is_better,
        coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg, auc
    FROM saved_models LEFT JOIN ({rank_sum_auc("scored", "model_id")}) USING (model_id)"""

AREA_UNDER_ROC_BY_COUNTRY = (
    f"WITH {_CURRENT_MODEL_SCORES_CTE} {rank_sum_auc('scored', 'group_country')}"
)

AREA_UNDER_PR = f"""
    WITH {_ALL_MODEL_SCORES_CTE},
    curve AS (
        SELECT DISTINCT model_id, margin, avg(label) OVER down AS precision,
            sum(label) OVER down / nullif(sum(label) OVER whole, 0) AS recall,
            avg(label) OVER whole AS yes_rate
        FROM scored
        WINDOW whole AS (PARTITION BY model_id), down AS (whole ORDER BY margin DESC)),
    strips AS (
        SELECT model_id, yes_rate, (recall - lag(recall, 1, 0) OVER down)
            * (precision + lag(precision, 1, precision) OVER down) / 2 AS area
        FROM curve WINDOW down AS (PARTITION BY model_id ORDER BY margin DESC))
    SELECT model_id, sum(area) AS area_under_pr, max(yes_rate) AS yes_rate
    FROM saved_models LEFT JOIN strips USING (model_id) GROUP BY model_id"""

ROC_CURVE = f"""
    WITH {_CURRENT_MODEL_SCORES_CTE}
    SELECT DISTINCT dense_rank() OVER down AS point_no, margin,
        (sum(label) OVER down)::BIGINT AS true_pos, (sum(1 - label) OVER down)::BIGINT AS false_pos,
        true_pos / nullif(sum(label) OVER (), 0) AS tpr,
        false_pos / nullif(sum(1 - label) OVER (), 0) AS fpr
    FROM scored WINDOW down AS (ORDER BY margin DESC)"""

CONFUSION = f"""
    WITH {_ALL_MODEL_SCORES_CTE}
    SELECT model_id, {_CONFUSION_COUNTS}, avg((prediction = label)::DOUBLE) AS accuracy,
        avg({log_loss("margin")}) AS log_loss
    FROM saved_models LEFT JOIN scored USING (model_id) GROUP BY model_id"""

THRESHOLD_SWEEP = f"""
    WITH {_CURRENT_MODEL_SCORES_CTE},
    decided AS (
        SELECT pct::INTEGER AS threshold_pct, label,
            (probability > pct / 100)::INTEGER AS prediction
        FROM range(1, 100) AS thresholds(pct) LEFT JOIN scored ON true),
    counted AS (
        SELECT threshold_pct, {_CONFUSION_COUNTS},
            coalesce(2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0), 0) AS f1
        FROM decided GROUP BY threshold_pct)
    SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold_pct) = 1 AS is_best FROM counted"""

CALIBRATION_BINS = f"""
    WITH {_ALL_MODEL_SCORES_CTE}
    SELECT model_id, least(floor(10 * probability), 9)::INTEGER AS bin_no, count(*) AS n_examples,
        avg(probability) AS mean_probability, avg(label) AS yes_rate
    FROM scored GROUP BY ALL"""

ACTIVE_MODEL_DAILY_METRICS = f"""
    WITH {_ALL_MODEL_SCORES_CTE},
    in_service AS (
        SELECT *, {REPLY_DAY} AS reply_day FROM scored
        WHERE epoch_us(saved_at) <= m_time::HUGEINT * 1000
        QUALIFY row_number() OVER (
            PARTITION BY archive_id ORDER BY saved_at DESC, model_id DESC) = 1)
    SELECT reply_day, model_id, count(*) AS n_examples,
        count(*) FILTER (prediction = label) AS n_correct, avg({log_loss("margin")}) AS log_loss
    FROM in_service WHERE reply_day IS NOT NULL GROUP BY ALL"""
