"""DuckDB reference queries for the answering jobs, assuming the offline generator."""

from visitlore.operators.answers import PROMPT_BLOCKS
from visitlore.plans.indexing_sql import REQUESTS_SQL, summary_documents_sql
from visitlore.plans.search_sql import CANDIDATES_SQL, FILTERED_HITS_SQL
from visitlore.plans.shared_sql import (
    json_object,
    json_string,
    trim_sql,
    is_valid_vector_sql,
)
from visitlore.plans.summaries_sql import APPOINTMENTS_SQL
from visitlore.schemas import RECORD_SCHEMA

_BULLET = r"""'- ' || coalesce(nullif(trim(regexp_replace(
    regexp_replace(document,
        '(Internal appointment ID is|It was scheduled for patient with ID) \S+\.', '', 'g'),
    '[\s\pZ]+', ' ', 'g')), ''), 'An appointment without further details.')"""

_SEARCHED = f"""(
    SELECT prompt_id, received_at, prompt, context, best_score, answer,
           coalesce(n_candidates, 0) AS n_candidates, coalesce(n_hits, 0)::INT AS n_hits,
           coalesce(source_ids, []) AS source_ids,
           CASE WHEN prompt IS NULL THEN 'invalid'
                WHEN NOT EXISTS (FROM vector_entry) THEN 'no_index'
                WHEN NOT {is_valid_vector_sql("embedding")} THEN 'search_error'
                WHEN n_candidates IS NULL THEN 'no_results'
                WHEN n_hits IS NULL THEN 'below_threshold' ELSE 'ok' END AS status
    FROM {REQUESTS_SQL}
    LEFT JOIN (SELECT prompt_id, count(*) AS n_candidates FROM {CANDIDATES_SQL} GROUP BY ALL)
        USING (prompt_id)
    LEFT JOIN (
        SELECT prompt_id, count(*) AS n_hits, list(record_id ORDER BY rank) AS source_ids,
               max(score) AS best_score, string_agg(document, chr(10) ORDER BY rank) AS context,
               string_agg({_BULLET}, chr(10) ORDER BY rank) AS answer
        FROM ({FILTERED_HITS_SQL}) GROUP BY ALL) USING (prompt_id))"""

ANSWERS = f"SELECT prompt_id, status, source_ids, context, answer FROM {_SEARCHED}"

ANSWER_LOG = f"""
SELECT prompt_id, received_at, status, source_ids, best_score, answer FROM {_SEARCHED}
"""

MODEL_PROMPTS = f"""
SELECT prompt_id, n_hits, context,
       concat_ws(chr(10) || chr(10), '{PROMPT_BLOCKS[0]}', 'USER PROMPT: ' || prompt, context,
                 '{PROMPT_BLOCKS[3]}') AS model_prompt
FROM {_SEARCHED} WHERE status = 'ok'
"""

ANSWER_STATUSES = f"""
SELECT prompt_id,
       CASE WHEN searched.status != 'ok' THEN searched.status
            WHEN reply_id IS NULL THEN 'not_called'
            WHEN http_status < 400 THEN 'ok' ELSE 'generator_error' END AS status,
       n_candidates, n_hits, if(searched.status = 'ok', reply_id, NULL) AS reply_id
FROM {_SEARCHED} AS searched
LEFT JOIN (FROM model_reply
           QUALIFY row_number() OVER (PARTITION BY prompt_id ORDER BY reply_id DESC) = 1)
    USING (prompt_id)
"""

SOURCE_RECORDS_SQL = f"""
SELECT prompt_id, rank, record_id,
       if(metadata.appointment_id IS NULL, [], [metadata.appointment_id]) AS appointment_ids,
       {", ".join(f"metadata.{name} AS {name}" for name in list(RECORD_SCHEMA)[1:])}
FROM ({FILTERED_HITS_SQL}) JOIN vector_entry USING (record_id)
"""

ASSEMBLED_REPLIES_SQL = f"""
WITH lines AS (
    SELECT reply_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT reply_id, string_split(body, chr(10)) AS parts
          FROM model_reply WHERE http_status < 400)
), decoded AS (
    SELECT *, {json_string("top", "response")} AS fragment
    FROM (SELECT *, {json_object("line")} AS top FROM lines WHERE {trim_sql("line")} != ''))
SELECT reply_id, any_value(http_status < 400) IS NOT TRUE AS failed,
       if(failed, '[SLM API error]', coalesce(string_agg(fragment, '' ORDER BY number), ''))
           AS answer,
       count(fragment)::INT AS n_fragments, (count(line) - count(top))::INT AS n_bad_lines
FROM model_reply LEFT JOIN decoded USING (reply_id) GROUP BY reply_id
"""

PATIENT_HISTORIES_SQL = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id
        ORDER BY scheduled_start_time DESC NULLS LAST, appointment_id DESC) AS place
    FROM {summary_documents_sql(APPOINTMENTS_SQL)})
SELECT id AS patient_id, count(appointment_id) AS n_appointments,
       coalesce(list(appointment_id ORDER BY place) FILTER (place <= 10), []) AS appointment_ids,
       string_agg(document, chr(10) ORDER BY place) FILTER (place <= 10) AS context
FROM subject LEFT JOIN placed ON id = placed.patient_id GROUP BY id
"""
