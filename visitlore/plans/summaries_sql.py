"""DuckDB reference queries for the summary jobs."""

from visitlore.plans.loading_sql import current_table_sql, snapshot_table_sql
from visitlore.schemas import (
    RECORD_SCHEMA,
    RECORD_TIME_COLUMNS,
    SCHEDULING_SCHEMAS,
    SUMMARY_TOPIC,
)

_SNAPSHOT_TABLES = {name: snapshot_table_sql(name) for name in SCHEDULING_SCHEMAS}
_CURRENT_TABLES = {name: current_table_sql(name) for name in SCHEDULING_SCHEMAS}

_APPOINTMENTS_SQL_TEMPLATE = """
SELECT visit.id AS appointment_id, patient.id AS patient_id,
       patient.first_name || ' ' || patient.last_name AS patient_name, number.mrn AS patient_mrn,
       scheduled_start_time, scheduled_end_time,
       (SELECT name FROM {visit_type} WHERE id = visit.visit_type) AS visit_type,
       (SELECT name FROM {visit_template} WHERE id = visit.visit_template) AS visit_template,
       (SELECT name FROM {study} WHERE id = visit.study) AS study_name,
       (SELECT name FROM {appointment_status} WHERE id = visit.appointment_status)
           AS appointment_status,
       (SELECT name FROM {appointment_status_reason} WHERE id = visit.appointment_status_reason)
           AS appointment_status_reason,
       comment
FROM {booked_visit} AS visit
LEFT JOIN ({subject_mrn} AS number LEFT JOIN {subject} AS patient ON patient.id = number.subject)
    ON number.id = visit.subject_mrn
"""

_PATIENTS_SQL_TEMPLATE = """
SELECT patient.id AS subject_id, mrn, first_name, last_name, birthdate, gender,
       count(visit.id) AS total_booked_visits,
       min(scheduled_start_time) AS first_visit, max(scheduled_end_time) AS last_visit
FROM {subject} AS patient
LEFT JOIN {subject_mrn} AS number ON number.subject = patient.id
LEFT JOIN {booked_visit} AS visit ON visit.subject_mrn = number.id
GROUP BY ALL
"""

_STUDIES_SQL_TEMPLATE = """
SELECT id AS study_id, local_id, irb, name, status, coalesce(subjects, 0) AS total_subjects,
       coalesce(visits, 0) * coalesce(enrolments, 1) AS total_booked_visits,
       coalesce(visits, 0) AS distinct_booked_visits, first_visit, last_visit
FROM {study}
LEFT JOIN (
    SELECT study AS id, count(*) AS enrolments,
           count(DISTINCT subject) FILTER (subject IN (SELECT id FROM {subject})) AS subjects
    FROM {study_subject} GROUP BY study) USING (id)
LEFT JOIN (
    SELECT study AS id, count(*) AS visits,
           min(scheduled_start_time) AS first_visit, max(scheduled_end_time) AS last_visit
    FROM {booked_visit} GROUP BY study) USING (id)
"""

_VISIT_TEMPLATES_SQL_TEMPLATE = """
SELECT template.id AS visit_id, template.name AS visit_name, visit.study AS study_id,
       any_value(trial.name) AS study_name, count(visit.id) AS total_bookings,
       count(DISTINCT number.subject) AS unique_subjects,
       min(scheduled_start_time) AS first_scheduled, max(scheduled_end_time) AS last_scheduled
FROM {visit_template} AS template
LEFT JOIN {booked_visit} AS visit ON visit.visit_template = template.id
LEFT JOIN {study} AS trial ON trial.id = visit.study
LEFT JOIN {subject_mrn} AS number ON number.id = visit.subject_mrn
GROUP BY ALL
"""

_RESOURCES_SQL_TEMPLATE = """
SELECT item.id AS resource_id, name AS resource_name, count(booking.id) AS total_bookings,
       sum(duration)::BIGINT AS total_duration_minutes,
       min(scheduled_start_time) AS first_booking, max(scheduled_end_time) AS last_booking
FROM {resource} AS item LEFT JOIN {booked_resource} AS booking ON booking.resource = item.id
GROUP BY ALL
"""

APPOINTMENTS_SQL = _APPOINTMENTS_SQL_TEMPLATE.format(**_SNAPSHOT_TABLES)
PATIENTS_SQL = _PATIENTS_SQL_TEMPLATE.format(**_SNAPSHOT_TABLES)
STUDIES_SQL = _STUDIES_SQL_TEMPLATE.format(**_SNAPSHOT_TABLES)
VISIT_TEMPLATES_SQL = _VISIT_TEMPLATES_SQL_TEMPLATE.format(**_SNAPSHOT_TABLES)
RESOURCES_SQL = _RESOURCES_SQL_TEMPLATE.format(**_SNAPSHOT_TABLES)

CURRENT_APPOINTMENTS_SQL = _APPOINTMENTS_SQL_TEMPLATE.format(**_CURRENT_TABLES)
CURRENT_PATIENTS_SQL = _PATIENTS_SQL_TEMPLATE.format(**_CURRENT_TABLES)
CURRENT_STUDIES_SQL = _STUDIES_SQL_TEMPLATE.format(**_CURRENT_TABLES)
CURRENT_VISIT_TEMPLATES_SQL = _VISIT_TEMPLATES_SQL_TEMPLATE.format(**_CURRENT_TABLES)
CURRENT_RESOURCES_SQL = _RESOURCES_SQL_TEMPLATE.format(**_CURRENT_TABLES)


def _row_image_sql(alias: str) -> str:
    fields = ", ".join(
        f"'{name}', "
        + (
            f"epoch_ms({alias}.{name})"
            if name in RECORD_TIME_COLUMNS
            else f"{alias}.{name}"
        )
        for name in RECORD_SCHEMA
    )
    return f"if({alias}.appointment_id IS NULL, NULL, json_object({fields}))"


_LATEST_SOURCE_CHANGE_TS_SQL = """(
    SELECT epoch_ms(max(logged_at)) FROM change_message
    WHERE replace(topic, 'appointments.scheduler.', '') IN (
        'booked_visit', 'subject_mrn', 'subject', 'study', 'visit_template', 'visit_type',
        'appointment_status', 'appointment_status_reason'))"""

APPOINTMENT_CHANGES_SQL = f"""
SELECT appointment_id,
       CASE WHEN earlier.appointment_id IS NULL THEN 'c'
            WHEN later.appointment_id IS NULL THEN 'd' ELSE 'u' END AS op,
       '{SUMMARY_TOPIC}' AS topic,
       json_object('before', {_row_image_sql("earlier")}, 'after', {_row_image_sql("later")},
                   'source', json_object('db', 'scheduler', 'table', 'appointment_summary'),
                   'op', op, 'ts_ms', {_LATEST_SOURCE_CHANGE_TS_SQL})::VARCHAR AS value
FROM ({APPOINTMENTS_SQL}) AS earlier FULL JOIN ({CURRENT_APPOINTMENTS_SQL}) AS later USING (appointment_id)
WHERE earlier IS DISTINCT FROM later
"""


def _violations_sql(summary_name: str, summary_sql: str, key: str) -> str:
    return f"""(
        WITH summary AS ({summary_sql}), cells AS (
            SELECT column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM summary)
            UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
        ), broken AS (
            SELECT '{key}' AS column_name, 'primary_key' AS rule FROM summary
            QUALIFY count(*) OVER (PARTITION BY {key}) > 1
            UNION ALL
            SELECT column_name, CASE
                WHEN column_name = 'resource_name' AND value IS NULL THEN 'not_null'
                WHEN column_name = 'comment' THEN if(strlen(value) > 65535, 'max_length', NULL)
                WHEN length(value) > CASE column_name WHEN 'patient_mrn' THEN 50
                    WHEN 'gender' THEN 32 WHEN 'status' THEN 64 ELSE 255 END THEN 'max_length'
                WHEN (column_name LIKE 'total%' OR column_name = 'unique_subjects')
                    AND value IS NOT NULL AND TRY_CAST(value AS INT) IS NULL THEN 'int_range' END
            FROM cells)
        SELECT '{summary_name}' AS summary_name, column_name, rule, count(*) AS violations
        FROM broken WHERE rule IS NOT NULL GROUP BY ALL)"""


CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(
    [
        _violations_sql("appointment_summary", APPOINTMENTS_SQL, "appointment_id"),
        _violations_sql("patient_summary", PATIENTS_SQL, "subject_id"),
        _violations_sql("study_summary", STUDIES_SQL, "study_id"),
        _violations_sql("visit_summary", VISIT_TEMPLATES_SQL, "visit_id"),
        _violations_sql("resource_summary", RESOURCES_SQL, "resource_id"),
    ]
)
