"""DuckDB reference queries for the preparation plans."""

from turnout.plans.common_sql import EXAMPLES_CTE, LOG_CTE, VERSIONS_CTE

LABELLED_EXAMPLES = f"""
    WITH {EXAMPLES_CTE} SELECT archive_id, group_city, group_lat, group_lon, label FROM labelled"""

SPLIT_BY_REPLY_ID = f"""
    WITH {EXAMPLES_CTE}
    SELECT archive_id, rsvp_id, label, (rsvp_id::HUGEINT * 7919 % 100 + 100) % 100 < 80 AS is_train
    FROM examples WHERE rsvp_id IS NOT NULL"""

LABELS_BY_RESPONSE = """
    SELECT response, count(*) AS n_rows, count(*) / (SELECT count(*) FROM rsvp_archive) AS share,
        CASE WHEN response = 'no' THEN 0 WHEN response IS NOT NULL THEN 1 END::DOUBLE
            AS batch_label,
        if(response = 'yes', 1, 0)::DOUBLE AS online_label,
        coalesce(response IN ('yes', 'no'), false) AS agree
    FROM rsvp_archive GROUP BY response"""

RESPONSE_CHANGES = f"""
    WITH {VERSIONS_CTE}
    SELECT oldest.response AS first_response, newest.response AS last_response,
        count(*) AS n_replies,
        coalesce((oldest.response = 'no') != (newest.response = 'no'), false) AS label_changed
    FROM versions AS oldest JOIN versions AS newest USING (rsvp_id)
    WHERE oldest.version_no = 1 AND newest.is_newest AND oldest.m_time < newest.m_time
    GROUP BY ALL"""

FEATURE_SUMMARY = f"""
    WITH {EXAMPLES_CTE}
    SELECT label::INTEGER AS label, feature, count(*) AS n_examples, avg(x) AS mean_value,
        stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value,
        count(*) FILTER (abs(x) > if(feature = 'group_lat', 90, 180)) AS n_out_of_range
    FROM examples UNPIVOT (x FOR feature IN (group_lat, group_lon)) GROUP BY ALL"""

LOCATION_DRIFT = f"""
    WITH {EXAMPLES_CTE}, {LOG_CTE},
    sides AS (
        SELECT false AS live, group_lat, group_lon, label FROM examples
        UNION ALL
        SELECT true, group_lat, group_lon, if(response = 'no', 0, 1) FROM log
        WHERE isfinite(group_lat) AND isfinite(group_lon)
            AND group_city IS NOT NULL AND response IS NOT NULL),
    cells AS (
        SELECT greatest(least(floor(group_lat / 10), 8), -9)::INTEGER AS lat_cell,
            greatest(least(floor(group_lon / 10), 17), -18)::INTEGER AS lon_cell,
            count(*) FILTER (NOT live) AS n_archive, count(*) FILTER (live) AS n_live,
            avg(label) FILTER (NOT live) AS archive_yes_rate,
            avg(label) FILTER (live) AS live_yes_rate
        FROM sides GROUP BY ALL)
    SELECT *,
        (n_live / nullif(sum(n_live) OVER (), 0)) / (nullif(n_archive, 0) / sum(n_archive) OVER ())
            AS share_ratio
    FROM cells"""
