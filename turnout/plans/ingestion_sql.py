"""DuckDB reference queries for the ingestion plans."""

from turnout.plans.common_sql import LAST_COMMITS_CTE, LOG_CTE, VERSIONS_CTE

PUBLISHED_FRAMES = (
    "SELECT frame_id, payload, strlen(payload) AS n_bytes FROM feed_frames"
)

ARCHIVED_DOCUMENTS = f"""
    WITH {LOG_CTE}
    SELECT log_partition, log_offset, rsvp_id, text AS body FROM log WHERE well_formed"""

ARCHIVED_AFTER_RESUME = f"""
    WITH {LOG_CTE}, {LAST_COMMITS_CTE}
    SELECT log_partition, log_offset,
        if(next_offset IS NULL, 'latest', 'committed') AS start_rule, text AS body
    FROM log LEFT JOIN (FROM last_commits WHERE consumer = 'archiver') USING (log_partition)
    WHERE well_formed AND if(
        next_offset IS NULL,
        logged_at > (SELECT max(committed_at) FROM offset_commits WHERE consumer = 'archiver'),
        log_offset >= next_offset)"""

QUARANTINED_RECORDS = f"""
    WITH {LOG_CTE}
    SELECT log_partition, log_offset,
        CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN text IS NULL THEN 'not_utf8'
            WHEN NOT json_valid(text) THEN 'not_json'
            WHEN NOT well_formed THEN 'not_object'
            WHEN NOT has_group THEN 'no_group'
            ELSE 'no_coordinates' END AS reason,
        octet_length(msg_value) AS n_bytes
    FROM log WHERE NOT located"""

CURRENT_REPLIES = f"""
    WITH {VERSIONS_CTE}
    SELECT rsvp_id, m_time, response, guests, member_id, group_id, origin
    FROM versions WHERE is_newest"""

OFFSET_RANGES = """
    SELECT floor(epoch_us(logged_at) / 5e6)::BIGINT * 5000 AS batch_ms, log_partition,
        min(log_offset) AS from_offset, max(log_offset) + 1 AS until_offset, count(*) AS n_records
    FROM rsvp_log GROUP BY ALL"""

CONSUMER_LAG = f"""
    WITH {LAST_COMMITS_CTE},
    pairs AS (
        FROM (SELECT DISTINCT consumer FROM offset_commits),
            (SELECT log_partition FROM offset_commits UNION SELECT log_partition FROM rsvp_log)),
    attempts AS (
        SELECT consumer, log_partition, count(commit_id) AS n_commits, count(failure) AS n_failed
        FROM pairs LEFT JOIN offset_commits USING (consumer, log_partition) GROUP BY ALL)
    SELECT consumer, log_partition, n_commits, n_failed, next_offset,
        max(log_offset) + 1 AS end_offset,
        if(next_offset IS NULL, NULL, count(*) FILTER (log_offset >= next_offset)) AS n_unread
    FROM attempts
    LEFT JOIN last_commits USING (consumer, log_partition)
    LEFT JOIN rsvp_log USING (log_partition)
    GROUP BY consumer, log_partition, n_commits, n_failed, next_offset"""
