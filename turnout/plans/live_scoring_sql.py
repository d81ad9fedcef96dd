"""DuckDB reference queries for the live scoring plans."""

from turnout.plans.common_sql import (
    CURRENT_MODEL,
    LOG_CTE,
    SCORE_COLUMNS,
    field_value,
    rank_sum_auc,
)

_CURRENT_MODEL_SCORES_CTE = f"""{LOG_CTE},
    scored AS (SELECT *, {SCORE_COLUMNS} FROM log, {CURRENT_MODEL} WHERE complete AND located)"""

_PREVIOUS_MODEL_SCORES_CTE = f"""
    previous AS (
        FROM (FROM saved_models ORDER BY model_id DESC LIMIT 2) ORDER BY model_id LIMIT 1),
    by_previous AS (SELECT *, {SCORE_COLUMNS} FROM log, previous WHERE complete AND located)"""

STREAM_SCORES = f"""
    WITH {_CURRENT_MODEL_SCORES_CTE}
    SELECT log_partition, log_offset, group_city, group_lat, group_lon, response, margin,
        probability, prediction
    FROM scored"""

SCORES_OF_INTEGER_RESPONSES = f"""
    {STREAM_SCORES} WHERE {field_value("response", "integer")} IS NOT NULL"""

SCORES_BY_LABEL_RULE = f"""
    WITH {_CURRENT_MODEL_SCORES_CTE},
    rules(label_rule) AS (VALUES ('batch'), ('online')),
    labelled AS (
        SELECT label_rule, margin, prediction,
            if(label_rule = 'batch', response != 'no', response = 'yes')::DOUBLE AS label
        FROM rules LEFT JOIN scored ON true),
    hits AS (
        SELECT label_rule, count(*) FILTER (label = prediction) AS n_correct
        FROM labelled GROUP BY label_rule)
    SELECT label_rule, n_pos + n_neg AS n_scored, n_pos, n_correct, auc
    FROM hits JOIN ({rank_sum_auc("labelled", "label_rule")}) USING (label_rule)"""

SCORES_ACROSS_SWAP = f"""
    WITH {_CURRENT_MODEL_SCORES_CTE}, {_PREVIOUS_MODEL_SCORES_CTE},
    swap AS (SELECT min(epoch_us(logged_at)) + 30000000 AS swap_us FROM rsvp_log)
    SELECT log_partition, log_offset, model_id, probability, prediction
    FROM (
        FROM by_previous, swap WHERE epoch_us(logged_at) < swap_us
        UNION ALL
        FROM scored, swap WHERE epoch_us(logged_at) >= swap_us)"""

DISAGREEMENTS = f"""
    WITH {_CURRENT_MODEL_SCORES_CTE}, {_PREVIOUS_MODEL_SCORES_CTE}
    SELECT log_partition, log_offset, scored.group_city, scored.response,
        by_previous.probability AS old_probability, scored.probability AS new_probability,
        scored.prediction AS new_prediction
    FROM scored JOIN by_previous USING (log_partition, log_offset)
    WHERE scored.prediction != by_previous.prediction"""

WINDOW_TOTALS = f"""
    WITH {_CURRENT_MODEL_SCORES_CTE}
    SELECT floor(epoch_us(rsvp_log.logged_at) / 3e6)::BIGINT * 3000 AS window_ms,
        count(*) AS n_records, count(prediction) AS n_scored,
        count(*) FILTER (prediction = 1) AS n_predicted_yes,
        count(*) FILTER (prediction = if(response = 'no', 0, 1)) AS n_correct,
        avg(probability) AS mean_probability
    FROM rsvp_log LEFT JOIN scored USING (log_partition, log_offset) GROUP BY ALL"""

CITY_TOTALS = f"""
    WITH {_CURRENT_MODEL_SCORES_CTE}
    SELECT group_country, group_city, count(*) AS n_scored,
        count(*) FILTER (prediction = 1) AS n_predicted_yes,
        count(*) FILTER (response != 'no') AS n_actual_yes, sum(probability) AS expected_yes
    FROM scored GROUP BY ALL"""

WRITTEN_PER_PARTITION = f"""
    WITH {_CURRENT_MODEL_SCORES_CTE}
    SELECT log_partition, count(*) AS n_records, count(*) FILTER (log.well_formed) AS n_archived,
        count(prediction) AS n_scored, count(*) FILTER (prediction = 1) AS n_scored_yes,
        count(*) FILTER (log.located) AS n_online
    FROM log LEFT JOIN scored USING (log_partition, log_offset) GROUP BY log_partition"""
