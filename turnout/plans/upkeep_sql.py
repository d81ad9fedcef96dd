"""DuckDB reference queries for the maintenance plans in ``upkeep``."""

from turnout.plans.common_sql import LAST_COMMITS_CTE, LOG_CTE, REPLY_DAY, STORE_CTE

LOST_FRAMES = """
    SELECT frame_id, session_id, payload
    FROM feed_frames ANTI JOIN rsvp_log ON encode(payload) = msg_value"""

RECONCILED_MESSAGES = f"""
    WITH {LOG_CTE},
    firsts AS (
        SELECT log_partition, log_offset, text, count(*) OVER (PARTITION BY text) AS n_logged
        FROM log WHERE well_formed
        QUALIFY row_number() OVER (PARTITION BY text ORDER BY log_partition, log_offset) = 1)
    SELECT log_partition, log_offset, n_logged, count(doc_id) AS n_stored,
        CASE WHEN n_stored = 0 THEN 'missing' WHEN n_stored < n_logged THEN 'short'
            WHEN n_stored = n_logged THEN 'matched' ELSE 'surplus' END AS status
    FROM firsts LEFT JOIN rsvp_documents ON text = body
    GROUP BY log_partition, log_offset, n_logged"""

BACKFILLED_DOCUMENTS = f"""
    WITH {LOG_CTE}, {LAST_COMMITS_CTE}
    SELECT log_partition, log_offset, text AS body
    FROM log JOIN last_commits USING (log_partition)
    WHERE consumer = 'archiver' AND log_offset < next_offset AND well_formed
        AND text NOT IN (SELECT body FROM rsvp_documents)
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY log_partition, log_offset) = 1"""

DISTINCT_DOCUMENTS = """
    SELECT min(doc_id) AS doc_id, body, count(*) AS n_copies FROM rsvp_documents GROUP BY body"""

TYPED_DOCUMENTS = f"""
    WITH {STORE_CTE}
    SELECT doc_id, {REPLY_DAY} AS reply_day, rsvp_id, response, event_name, group_id, group_city,
        group_lat, group_lon, has_venue
    FROM store"""
