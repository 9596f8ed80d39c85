"""DuckDB reference queries for the indexing jobs."""

from visitlore.plans.messages_sql import (
    LATEST_WRITES_SQL,
    SUMMARY_EVENTS_SQL,
    record_key_sql,
)
from visitlore.plans.shared_sql import (
    to_dense_vector_sql,
    document,
    hashed_sparse_vector_sql,
    json_object,
    json_string,
    shown_millis,
    is_valid_vector_sql,
)
from visitlore.plans.summaries_sql import APPOINTMENTS_SQL, CURRENT_APPOINTMENTS_SQL
from visitlore.schemas import RECORD_SCHEMA, RECORD_TIME_COLUMNS

REQUESTS_SQL = f"""(
    SELECT *, {json_string("top", "prompt")} AS prompt
    FROM (SELECT *, {json_object("body")} AS top FROM query_request))"""

_ZERO_VECTOR_EXPR = "[0.0::DOUBLE FOR i IN range(384)]"


def summary_documents_sql(appointments_sql: str) -> str:
    start, end = (shown_millis(f"epoch_ms({name})") for name in RECORD_TIME_COLUMNS)
    return f"""(SELECT *, appointment_id::VARCHAR AS record_id,
        {document("appointment_id", start, end)} AS document FROM ({appointments_sql}))"""


def _with_embedding_sql(source_sql: str, text_col: str) -> str:
    """Build a subquery that adds the hashed ``embedding`` of ``text_col`` to each row."""
    texts_sql = (
        f"(SELECT DISTINCT md5({text_col}) AS text_key, {text_col} AS text FROM given)"
    )
    return f"""(
        WITH given AS (FROM {source_sql})
        SELECT given.*, coalesce(vector, {_ZERO_VECTOR_EXPR})::FLOAT[] AS embedding
        FROM given LEFT JOIN {to_dense_vector_sql(hashed_sparse_vector_sql(texts_sql, "text_key"), "text_key")}
            ON text_key = md5({text_col}))"""


STORED_DOCUMENTS_SQL = f"""
SELECT record_id, {document("appointment_id", *map(shown_millis, RECORD_TIME_COLUMNS))} AS document
FROM (SELECT record_id, unnest(metadata) FROM vector_entry)
"""

_TEXTS_SQL = f"""(
    SELECT 'document' AS side, record_id AS text_id, document AS content FROM vector_entry
    UNION ALL SELECT 'prompt', prompt_id::VARCHAR, prompt
    FROM {REQUESTS_SQL} WHERE prompt IS NOT NULL)"""

TEXT_VECTORS_SQL = (
    f"SELECT side, text_id, embedding FROM {_with_embedding_sql(_TEXTS_SQL, 'content')}"
)

WEIGHTED_VECTORS_SQL = f"""
WITH fields AS (
    SELECT record_id, unnest(range(5)) AS field, unnest([2, 2, 1, 1, 0.5]) AS weight,
           unnest([metadata.patient_name, metadata.study_name, metadata.visit_template,
                   metadata.appointment_status, metadata.comment]) AS text
    FROM vector_entry
), cells AS {hashed_sparse_vector_sql("fields", "record_id, field, weight")},
sums AS (SELECT record_id, position, sum(weight * x) AS total FROM cells GROUP BY ALL),
scaled AS (
    SELECT record_id, position,
           round(total / sqrt(sum(total * total) OVER (PARTITION BY record_id)), 6) AS x
    FROM sums WHERE total != 0)
SELECT record_id,
       (SELECT count(DISTINCT field) FROM cells WHERE record_id = entry.record_id)::INT AS n_fields,
       coalesce(vector, {_ZERO_VECTOR_EXPR}) AS embedding
FROM vector_entry AS entry LEFT JOIN {to_dense_vector_sql("scaled", "record_id")} USING (record_id)
"""

VECTOR_STATUSES_SQL = f"""
SELECT record_id,
       CASE WHEN embedding IS NULL THEN 'missing' WHEN len(embedding) != 384 THEN 'wrong_width'
            WHEN {is_valid_vector_sql("embedding")} THEN 'stored' ELSE 'not_finite' END AS status,
       len(embedding)::INT AS width,
       if(status = 'stored', sqrt(list_sum([x::DOUBLE * x FOR x IN embedding])), NULL) AS norm
FROM vector_entry
"""

BACKFILLED_ENTRIES_SQL = f"""
SELECT record_id, patient_name, patient_mrn, document, embedding
FROM {_with_embedding_sql(summary_documents_sql(APPOINTMENTS_SQL), "document")}
"""

STREAMED_ENTRIES_SQL = f"""
SELECT record_id, seq, patient_name, patient_mrn, document, embedding
FROM {_with_embedding_sql(LATEST_WRITES_SQL, "document")}
"""

MERGED_ENTRIES_SQL = f"""
SELECT record_id,
       CASE WHEN seq IS NULL THEN 'kept' WHEN stored.document IS NULL THEN 'inserted'
            ELSE 'replaced' END AS action,
       seq, coalesce(written.document, stored.document) AS document,
       coalesce(written.embedding, stored.embedding) AS embedding
FROM vector_entry AS stored FULL JOIN ({STREAMED_ENTRIES_SQL}) AS written USING (record_id)
"""

ENTRIES_WITH_DELIVERIES_SQL = f"""
SELECT record_id, seq,
       if(seq IS NULL, metadata.appointment_status, appointment_status) AS appointment_status,
       if(seq IS NULL, metadata.comment, comment) AS comment, coalesce(deliveries, 0) AS deliveries
FROM vector_entry FULL JOIN {LATEST_WRITES_SQL} USING (record_id)
"""

REMAINING_ENTRIES_SQL = f"""
WITH named AS (
    SELECT seq, patient_mrn, appointment_status,
           (event ->> '$.op') IS NOT DISTINCT FROM 'd' AS deleted,
           if(deleted, {record_key_sql("before")}, record_id) AS target
    FROM {SUMMARY_EVENTS_SQL}
), newest AS (
    SELECT *, target AS record_id FROM named WHERE target IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY seq DESC) = 1)
SELECT record_id, seq, if(seq IS NULL, metadata.patient_mrn, patient_mrn) AS patient_mrn,
       if(seq IS NULL, metadata.appointment_status, appointment_status) AS appointment_status
FROM vector_entry FULL JOIN newest USING (record_id) WHERE deleted IS NOT TRUE
"""

CURRENT_DOCUMENTS_SQL = f"""
SELECT record_id, latest.document,
       CASE WHEN original.document IS NULL THEN 'new'
            WHEN original.document = latest.document THEN 'same' ELSE 'rewritten' END AS change
FROM {summary_documents_sql(CURRENT_APPOINTMENTS_SQL)} AS latest
LEFT JOIN {summary_documents_sql(APPOINTMENTS_SQL)} AS original USING (record_id)
"""

_CHANGED_FIELD_EXPRS = ", ".join(
    f"if(metadata.{name} IS DISTINCT FROM {f'epoch_ms({name})' if name in RECORD_TIME_COLUMNS else name},"
    f" '{name}', NULL)"
    for name in RECORD_SCHEMA
)

ENTRY_DRIFT_SQL = f"""
SELECT record_id, state, if(state = 'stale', differing, []) AS changed_fields
FROM (
    SELECT coalesce(record_id, appointment_id::VARCHAR) AS record_id,
           list_sort([name FOR name IN [{_CHANGED_FIELD_EXPRS}] IF name IS NOT NULL]) AS differing,
           CASE WHEN document IS NULL THEN 'missing' WHEN appointment_id IS NULL THEN 'orphan'
                WHEN len(differing) > 0 THEN 'stale' ELSE 'current' END AS state
    FROM vector_entry FULL JOIN ({APPOINTMENTS_SQL}) ON record_id = appointment_id::VARCHAR)
"""
