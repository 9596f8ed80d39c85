"""DuckDB reference queries for the exact search jobs, using brute-force scoring of all pairs."""

from visitlore.plans.indexing_sql import REQUESTS_SQL
from visitlore.plans.shared_sql import is_valid_vector_sql, words
from visitlore.plans.summaries_sql import APPOINTMENTS_SQL

_TOKEN_PATTERN = "[A-Za-z0-9+/]{20,}=="
_NAME_PATTERN = rf"{_TOKEN_PATTERN}[\s\pZ\x{{0B}}\x{{85}}]{_TOKEN_PATTERN}"

VALIDATED_REQUESTS_SQL = f"""
SELECT prompt_id, prompt IS NOT NULL AS is_valid, prompt,
       if(prompt IS NULL, 'Missing ''prompt'' in request body', NULL) AS error
FROM {REQUESTS_SQL}
"""

IDENTIFIERS_SQL = f"""
SELECT prompt_id, regexp_extract_all(prompt, '{_NAME_PATTERN}') AS names,
       regexp_extract_all(regexp_replace(prompt, '{_NAME_PATTERN}', '?', 'g'), '{_TOKEN_PATTERN}') AS mrns
FROM {REQUESTS_SQL} WHERE prompt IS NOT NULL
"""

PATIENT_MATCHES_SQL = f"""
SELECT prompt_id, record_id, list_contains(names, metadata.patient_name) IS TRUE AS by_name,
       list_contains(mrns, metadata.patient_mrn) IS TRUE AS by_mrn
FROM ({IDENTIFIERS_SQL}), vector_entry WHERE by_name OR by_mrn
"""

KEYWORD_MATCHES_SQL = f"""
WITH known AS (
    SELECT DISTINCT unnest(['study_name', 'visit_template']) AS field,
           unnest([metadata.study_name, metadata.visit_template]) AS field_value
    FROM vector_entry)
SELECT prompt_id, field, field_value
FROM (SELECT *, array_to_string({words("prompt")}, ' ') AS said FROM {REQUESTS_SQL}),
     (SELECT *, array_to_string({words("field_value")}, ' ') AS phrase FROM known)
WHERE phrase != '' AND contains(' ' || said || ' ', ' ' || phrase || ' ')
"""

_VECTOR_PAIRS_SQL = f"""
    (SELECT prompt_id, embedding::DOUBLE[] AS a FROM query_request WHERE {is_valid_vector_sql("embedding")}),
    (SELECT record_id, embedding::DOUBLE[] AS b FROM vector_entry WHERE {is_valid_vector_sql("embedding")})"""

_SCORES_SQL = f"(SELECT prompt_id, record_id, list_inner_product(a, b) AS score FROM {_VECTOR_PAIRS_SQL})"

CANDIDATES_SQL = f"""(
    SELECT * FROM {_SCORES_SQL}
    WHERE (prompt_id, record_id) IN (SELECT (prompt_id, record_id) FROM ({PATIENT_MATCHES_SQL}))
       OR prompt_id IN (SELECT prompt_id FROM ({IDENTIFIERS_SQL}) WHERE len(names) + len(mrns) = 0))"""


def _rank_sql(scores_sql: str, metric: str = "score", direction: str = "DESC") -> str:
    window_spec = f"PARTITION BY prompt_id ORDER BY {metric} {direction}, record_id"
    return f"""(SELECT prompt_id, record_id, (row_number() OVER ({window_spec}))::INT AS rank, {metric}
        FROM {scores_sql})"""


TOP_INNER_PRODUCTS_SQL = f"SELECT * FROM {_rank_sql(_SCORES_SQL)} WHERE rank <= 10"

_DISTANCES_SQL = f"""(
    SELECT prompt_id, record_id,
           list_inner_product(a, a) + list_inner_product(b, b) - 2 * list_inner_product(a, b)
               AS distance
    FROM {_VECTOR_PAIRS_SQL})"""

NEAREST_BY_DISTANCE_SQL = (
    f"SELECT * FROM {_rank_sql(_DISTANCES_SQL, 'distance', 'ASC')} WHERE rank <= 5"
)

THRESHOLD_HITS_SQL = f"SELECT * FROM {_rank_sql(_SCORES_SQL)} WHERE score >= 0.5"

FILTERED_THRESHOLD_HITS_SQL = (
    f"SELECT * FROM {_rank_sql(CANDIDATES_SQL)} WHERE score >= 0.4"
)

FILTERED_HITS_SQL = f"""
SELECT prompt_id, record_id, rank, score, document
FROM ({FILTERED_THRESHOLD_HITS_SQL}) JOIN vector_entry USING (record_id) WHERE rank <= 10
"""

_DISTANT_CANDIDATES_SQL = f"""(
    SELECT *, 1 - score AS distance FROM {_rank_sql(CANDIDATES_SQL)}
    WHERE rank <= 10 AND distance >= 0.4)"""

DISTANCE_SCORED_HITS_SQL = f"""
SELECT *, (prompt_id, record_id) IN (SELECT (prompt_id, record_id) FROM ({FILTERED_HITS_SQL}))
    AS is_intended
FROM {_rank_sql(_DISTANT_CANDIDATES_SQL, "distance")}
"""

_KEYWORD_CANDIDATES_SQL = f"""(
    SELECT prompt_id, record_id, score
    FROM {CANDIDATES_SQL} JOIN vector_entry USING (record_id)
    LEFT JOIN (
        SELECT prompt_id, list(field_value) FILTER (field = 'study_name') AS studies,
               list(field_value) FILTER (field = 'visit_template') AS templates
        FROM ({KEYWORD_MATCHES_SQL}) GROUP BY ALL) USING (prompt_id)
    WHERE (studies IS NULL OR list_contains(studies, metadata.study_name))
      AND (templates IS NULL OR list_contains(templates, metadata.visit_template)))"""

KEYWORD_FILTERED_HITS_SQL = f"""
SELECT * FROM {_rank_sql(_KEYWORD_CANDIDATES_SQL)} WHERE rank <= 10 AND score >= 0.4
"""

# The status is a model prediction, so it is read from asked_status (prompt_id, appointment_status).
QUESTION_CONDITIONS_SQL = f"""
WITH named AS (
    SELECT prompt_id, id FROM (SELECT prompt_id, unnest(names) AS said FROM ({IDENTIFIERS_SQL}))
    JOIN subject ON said = first_name || ' ' || last_name
    UNION
    SELECT prompt_id, subject FROM (SELECT prompt_id, unnest(mrns) AS mrn FROM ({IDENTIFIERS_SQL}))
    JOIN subject_mrn USING (mrn) WHERE subject IN (SELECT id FROM subject)
), mentioned AS (
    SELECT prompt_id, id
    FROM (SELECT prompt_id, array_to_string({words("prompt")}, ' ') AS said FROM {REQUESTS_SQL}),
         (SELECT id, array_to_string({words("name")}, ' ') AS phrase FROM study)
    WHERE phrase != '' AND contains(' ' || said || ' ', ' ' || phrase || ' ')
), asked AS (
    SELECT prompt_id, len(names) + len(mrns) = 0 AS names_nobody,
        coalesce((SELECT list(id ORDER BY id) FROM named WHERE prompt_id = own.prompt_id), [])
            AS patient_ids,
        coalesce((SELECT list(id ORDER BY id) FROM mentioned WHERE prompt_id = own.prompt_id), [])
            AS study_ids,
        (SELECT appointment_status FROM asked_status WHERE prompt_id = own.prompt_id) AS status
    FROM ({IDENTIFIERS_SQL}) AS own
), visits AS (
    SELECT patient_id, study, shown.appointment_status
    FROM ({APPOINTMENTS_SQL}) AS shown JOIN booked_visit ON appointment_id = id
), candidates AS (
    SELECT prompt_id, visits.* FROM named JOIN visits ON id = patient_id
    UNION ALL
    SELECT prompt_id, visits.* FROM asked, visits WHERE names_nobody
), counted AS (
    SELECT prompt_id, count(*) AS n FROM candidates JOIN asked USING (prompt_id)
    WHERE (len(study_ids) = 0 OR list_contains(study_ids, study))
      AND (status IS NULL OR status = appointment_status)
    GROUP BY prompt_id
)
SELECT prompt_id, patient_ids, study_ids, status AS appointment_status,
       coalesce(n, 0) AS n_appointments
FROM asked LEFT JOIN counted USING (prompt_id)
"""
