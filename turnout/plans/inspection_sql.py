"""DuckDB reference queries for the inspection plans."""

from turnout.plans.common_sql import (
    LEAF_FIELDS,
    LOG_CTE,
    OBJECT_FIELDS,
    STORE_CTE,
    field_value,
)

_SCHEMA_ROWS = [(name, "object") for name in OBJECT_FIELDS] + [
    leaf[1:] for leaf in LEAF_FIELDS
]
_SCHEMA_CTE = (
    f"layout(field_path, layout_type) AS (VALUES {', '.join(map(str, _SCHEMA_ROWS))})"
)

FLAT_MESSAGES = f"""
    WITH {LOG_CTE}
    SELECT log_partition, log_offset, well_formed, {", ".join(name for name, _, _ in LEAF_FIELDS)}
    FROM log"""

NULL_FILTER_COUNTS = f"""
    WITH {LOG_CTE}
    SELECT complete AS passes_top_level,
        complete AND {field_value("response", "integer")} IS NOT NULL AS passes_as_declared,
        located AND group_city IS NOT NULL AND response IS NOT NULL AS passes_leaves,
        located AS passes_online,
        count(*) AS n_records
    FROM log GROUP BY ALL"""

DECLARED_TYPE_AUDIT = f"""
    WITH {LOG_CTE}, {_SCHEMA_CTE},
    declared AS (
        SELECT field_path,
            if(field_path IN ('response', 'member.member_name'), 'integer', layout_type)
                AS declared_type
        FROM layout),
    checked AS (
        SELECT *, nullif(json_type(message, '$.' || field_path), 'NULL') AS found,
            CASE declared_type
                WHEN 'object' THEN found = 'OBJECT'
                WHEN 'text' THEN found = 'VARCHAR'
                WHEN 'number' THEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                ELSE found IN ('BIGINT', 'UBIGINT')
                    AND TRY_CAST(message ->> ('$.' || field_path) AS BIGINT) IS NOT NULL
            END AS fits
        FROM declared LEFT JOIN (SELECT message FROM log WHERE well_formed) ON true)
    SELECT field_path, declared_type, count(found) FILTER (fits) AS n_fit,
        count(found) - n_fit AS n_misfit, count(message) - count(found) AS n_missing
    FROM checked GROUP BY field_path, declared_type"""

INFERRED_FIELD_TYPES = f"""
    WITH RECURSIVE {STORE_CTE},
    nodes(doc_id, field_path, node) AS (
        SELECT doc_id, NULL::VARCHAR, message::JSON FROM store WHERE well_formed
        UNION ALL
        SELECT doc_id,
            if(json_type(node) = 'ARRAY', field_path || '[]', concat_ws('.', field_path, e.key)),
            e.value
        FROM nodes, json_each(node) AS e WHERE json_type(node) IN ('OBJECT', 'ARRAY')),
    kinds AS (
        SELECT doc_id, field_path,
            CASE WHEN coalesce(json_type(node), 'NULL') = 'NULL' THEN NULL
                WHEN json_type(node) = 'VARCHAR' THEN 'string'
                WHEN regexp_full_match(node, '-?[0-9]+') THEN 'integer'
                WHEN json_type(node) = 'DOUBLE' THEN 'number'
                ELSE lower(json_type(node)) END AS kind
        FROM nodes WHERE field_path IS NOT NULL)
    SELECT field_path,
        CASE WHEN count(DISTINCT kind) = 1 THEN max(kind)
            WHEN bool_and(kind IN ('integer', 'number')) THEN 'number'
            ELSE 'string' END AS inferred_type,
        count(DISTINCT kind) > 1 AS mixed,
        count(DISTINCT doc_id) FILTER (kind IS NOT NULL) AS n_documents
    FROM kinds GROUP BY field_path"""

FIELD_DRIFT = f"""
    WITH {LOG_CTE}, {STORE_CTE}, {_SCHEMA_CTE},
    messages AS (
        SELECT row_number() OVER () AS message_no, *
        FROM (SELECT false AS live, message FROM store UNION ALL SELECT true, message FROM log)),
    top AS (SELECT message_no, live, e.key, e.value FROM messages, json_each(message) AS e),
    paths AS (
        SELECT message_no, live, key AS field_path FROM top
        UNION
        SELECT message_no, live, key || '.' || unnest(json_keys(value)) FROM top)
    SELECT field_path, field_path IN (SELECT field_path FROM layout) AS declared,
        count(*) FILTER (NOT live) AS n_documents, count(*) FILTER (live) AS n_records,
        CASE WHEN n_documents = 0 THEN 'new' WHEN n_records = 0 THEN 'gone' ELSE 'kept' END
            AS status
    FROM paths GROUP BY field_path"""

DOCUMENT_PREVIEWS = """
    SELECT doc_id, (row_number() OVER (ORDER BY doc_id))::INTEGER AS row_no, body,
        if(length(body) <= 20, body, left(body, 17) || '...') AS short_body
    FROM rsvp_documents ORDER BY doc_id LIMIT 10"""
