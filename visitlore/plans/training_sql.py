"""DuckDB SQL equivalents of the training data jobs that involve no randomness."""

from visitlore.operators.prose import DEFAULT_INTENT, INTENT_RULES, REWRITES
from visitlore.plans.shared_sql import trim_sql
from visitlore.plans.summaries_sql import APPOINTMENTS_SQL

FIRST_APPOINTMENTS_SQL = (
    f"SELECT * FROM ({APPOINTMENTS_SQL}) ORDER BY appointment_id LIMIT 110"
)

PASSAGES_SQL = f"""
SELECT appointment_id, concat_ws(' ',
    'This appointment belongs to the study ''' || nullif(study_name, '') || '''.',
    'It was scheduled for patient ''' || nullif(patient_name, '') || '''.',
    'The visit type is ''' || nullif(visit_type, '') || '''.',
    'Visit template used was ''' || nullif(visit_template, '') || '''.',
    'Scheduled from ' || strftime(scheduled_start_time, '%Y-%m-%d %H:%M:%S')
        || ' to ' || strftime(scheduled_end_time, '%Y-%m-%d %H:%M:%S') || '.',
    'Status: ' || nullif(appointment_status, '') || '.',
    'appointment status is because of ' || nullif(appointment_status_reason, '') || '.',
    'Comment associated with the appointment is ' || nullif({trim_sql("comment")}, '')) AS passage
FROM ({APPOINTMENTS_SQL})
"""

_INTENT_WHEN_CLAUSES = " ".join(
    f"WHEN contains(lower({column}), '{substring}') THEN {rule_number}"
    for rule_number, (column, substring, _) in enumerate(INTENT_RULES, start=1)
)
_INTENT_PHRASES = [*(phrase for _, _, phrase in INTENT_RULES), DEFAULT_INTENT]
_BASE_QUERY_EXPR = f"{_INTENT_PHRASES}[rule_number] || coalesce(' in ' || nullif(lower(study_name), ''), '')"

INTENTS_SQL = f"""
SELECT appointment_id, CASE {_INTENT_WHEN_CLAUSES} ELSE 8 END AS rule_number, {trim_sql(_BASE_QUERY_EXPR)} AS base_query
FROM ({APPOINTMENTS_SQL})
"""

_REWRITE_EXPRS = ", ".join(
    trim_sql(f"replace(base_query, '{old}', '{new}')") for old, new in REWRITES
)

PARAPHRASES_SQL = f"""
SELECT base_query,
       unnest(list_distinct(
           [base_query, {_REWRITE_EXPRS}, upper(base_query[1]) || lower(base_query[2:])])) AS variant,
       count(*) AS n_appointments
FROM ({INTENTS_SQL}) GROUP BY base_query
"""

POSITIVE_PAIRS_SQL = f"""
SELECT appointment_id, variant AS query_text, passage, 1.0::DOUBLE AS label
FROM ({PASSAGES_SQL}) JOIN ({INTENTS_SQL}) USING (appointment_id) JOIN ({PARAPHRASES_SQL}) USING (base_query)
WHERE passage != ''
"""
