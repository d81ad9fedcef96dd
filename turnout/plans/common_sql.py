"""Shared CTEs and SQL fragments for the plans' DuckDB reference queries.

DuckDB's JSON reader accepts NaN and trailing commas, and uses the first value of a duplicate key.
The queries are only valid for messages that contain none of these.
"""

# The column name, JSON path and type of each leaf field in a message.
LEAF_FIELDS = (
    ("event_id", "event.eventID", "text"),
    ("event_name", "event.eventName", "text"),
    ("event_url", "event.eventURL", "text"),
    ("event_time", "event.time", "integer"),
    ("group_city", "group.group_city", "text"),
    ("group_country", "group.group_country", "text"),
    ("group_id", "group.group_id", "integer"),
    ("group_lat", "group.group_lat", "number"),
    ("group_lon", "group.group_lon", "number"),
    ("group_name", "group.group_name", "text"),
    ("group_state", "group.group_state", "text"),
    ("guests", "guests", "integer"),
    ("member_id", "member.member_id", "integer"),
    ("member_name", "member.member_name", "text"),
    ("m_time", "m_time", "integer"),
    ("response", "response", "text"),
    ("rsvp_id", "rsvp_id", "integer"),
    ("venue_lat", "venue.lat", "number"),
    ("venue_lon", "venue.lon", "number"),
    ("venue_id", "venue.venue_id", "integer"),
    ("venue_name", "venue.venue_name", "text"),
    ("visibility", "visibility", "text"),
)
OBJECT_FIELDS = ("event", "group", "member", "venue")


def field_value(path: str, field_type: str) -> str:
    """Build SQL that extracts a field from the JSON column ``message``; null on a type mismatch."""
    text_expr = f"(message ->> '$.{path}')"
    type_expr = f"json_type(message, '$.{path}')"
    return {
        "object": f"if({type_expr} = 'OBJECT', true, NULL)",
        "text": text_expr,
        "integer": f"if({type_expr} IN ('BIGINT', 'UBIGINT'), TRY_CAST({text_expr} AS BIGINT), NULL)",
        "number": f"if({type_expr} IN ('BIGINT', 'UBIGINT', 'DOUBLE'), {text_expr}::DOUBLE, NULL)",
    }[field_type]


def _parse_messages_sql(table: str, text_expr: str) -> str:
    leaf_columns = ", ".join(
        f"{field_value(path, field_type)} AS {name}"
        for name, path, field_type in LEAF_FIELDS
    )
    object_flags = ", ".join(
        f"{field_value(name, 'object')} IS NOT NULL AS has_{name}"
        for name in OBJECT_FIELDS
    )
    return f"""
        SELECT *, message IS NOT NULL AS well_formed, {leaf_columns}, {object_flags},
            has_event AND has_group AND has_member AND has_venue AND guests IS NOT NULL
                AND m_time IS NOT NULL AND response IS NOT NULL AND rsvp_id IS NOT NULL
                AND visibility IS NOT NULL AS complete,
            group_lat IS NOT NULL AND group_lon IS NOT NULL AS located
        FROM (
            SELECT *, {text_expr} AS text,
                if(json_valid(text) AND regexp_matches(text, '^\\s*[{{]'), text, NULL) AS message
            FROM {table})"""


LOG_CTE = f"log AS ({_parse_messages_sql('rsvp_log', 'TRY(decode(msg_value))')})"
STORE_CTE = f"store AS ({_parse_messages_sql('rsvp_documents', 'body')})"

POINTS_CTE = f"""{LOG_CTE},
    points AS (
        SELECT *, floor(epoch_us(logged_at) / 5e6)::BIGINT * 5000 AS batch_ms,
            if(response = 'yes', 1, 0)::DOUBLE AS label
        FROM log WHERE located)"""

VERSIONS_CTE = f"""{LOG_CTE},
    versions AS (
        SELECT *,
            row_number() OVER (
                PARTITION BY rsvp_id
                ORDER BY m_time, origin = 'log', logged_at, log_partition, log_offset, archive_id
            ) AS version_no,
            version_no = count(*) OVER (PARTITION BY rsvp_id) AS is_newest
        FROM (
            SELECT rsvp_id, m_time, response, guests, member_id, group_id, 'log' AS origin,
                logged_at, log_partition, log_offset
            FROM log
            UNION ALL BY NAME
            SELECT rsvp_id, m_time, response, guests, member_info.member_id AS member_id,
                group_info.group_id AS group_id, 'archive' AS origin, archive_id
            FROM rsvp_archive)
        WHERE rsvp_id IS NOT NULL AND m_time IS NOT NULL)"""

LAST_COMMITS_CTE = """
    last_commits AS (
        SELECT consumer, log_partition, next_offset FROM offset_commits WHERE failure IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY consumer, log_partition ORDER BY committed_at DESC, commit_id DESC) = 1)"""

EXAMPLES_CTE = """
    labelled AS (
        SELECT *, if(response = 'no', 0, 1)::DOUBLE AS label
        FROM (SELECT archive_id, rsvp_id, m_time, response, group_info.* FROM rsvp_archive)
        WHERE response IS NOT NULL AND group_city IS NOT NULL
            AND group_lat IS NOT NULL AND group_lon IS NOT NULL),
    examples AS (SELECT * FROM labelled WHERE isfinite(group_lat) AND isfinite(group_lon))"""

REPLY_DAY = """
    DATE '1970-01-01'
        + if(m_time BETWEEN 0 AND 253402300799999, m_time // 86400000, NULL)::INTEGER"""

CURRENT_MODEL = "(SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1)"

SCORE_COLUMNS = """
    intercept + coef_lat * group_lat + coef_lon * group_lon AS margin,
    1 / (1 + exp(-margin)) AS probability,
    if(probability > threshold, 1, 0)::DOUBLE AS prediction"""


def log_loss(margin: str) -> str:
    return f"greatest({margin}, 0) + ln(1 + exp(-abs({margin}))) - label * ({margin})"


def rank_sum_auc(scores_table: str, group_key: str) -> str:
    """Build SQL for label counts and ROC AUC per group, using the Mann-Whitney rank sum."""
    return f"""
        SELECT {group_key}, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
            (sum(mid_rank * label) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_key} ORDER BY margin)
                + (count(*) OVER (PARTITION BY {group_key}, margin) - 1) / 2 AS mid_rank
            FROM {scores_table})
        GROUP BY {group_key}"""
