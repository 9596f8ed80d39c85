"""DuckDB expressions shared by the ``*_sql`` modules."""

from visitlore.functions.text import WHITE_SPACE


def trim_sql(text: str) -> str:
    return f"trim({text}, '{WHITE_SPACE}')"


def words(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{Nd}}]+')"


def is_valid_vector_sql(vector: str) -> str:
    finite_values = f"[x FOR x IN {vector} IF isfinite(x)]"
    return f"coalesce(len({vector}) = 384 AND len({finite_values}) = 384, false)"


def json_object(text: str) -> str:
    """Return SQL that parses the text as a JSON object, or yields NULL if it is not one."""
    object_or_null = f"if(json_type({text}) = 'OBJECT', {text}::JSON, NULL)"
    return f"CASE WHEN json_valid({text}) THEN {object_or_null} END"


def is_nonempty_object_sql(value: str) -> str:
    return f"coalesce(json_type({value}) = 'OBJECT' AND len(json_keys({value})) > 0, false)"


def json_string(value: str, key: str) -> str:
    return f"if(json_type({value}, '$.{key}') = 'VARCHAR', {value} ->> '$.{key}', NULL)"


def json_integer(value: str, key: str) -> str:
    is_integer = f"json_type({value}, '$.{key}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, TRY_CAST({value} ->> '$.{key}' AS BIGINT), NULL)"


def format_long_datetime_sql(timestamp: str) -> str:
    return f"strftime({timestamp}, '%B %d, %Y at %I:%M %p')"


def shown_millis(millis: str) -> str:
    return f"""CASE WHEN {millis} BETWEEN -62135596800000 AND 253402300799999
        THEN {format_long_datetime_sql(f"epoch_ms({millis})")} ELSE {millis}::VARCHAR END"""


def document(appointment_id: str, start_time: str, end_time: str) -> str:
    """Return SQL that renders the index document for a row with the record schema.

    The arguments are SQL expressions for the formatted ID, start time and end time.
    """

    def trim_to_null(column: str) -> str:
        return f"nullif({trim_sql(column)}, '')"

    status = trim_to_null("appointment_status")
    return f"""concat_ws(' ',
        'This appointment is part of the clinical study titled ''' || {trim_to_null("study_name")} || '''.',
        coalesce(
            'It was scheduled for patient with with name ''' || {trim_to_null("patient_name")} || '''.',
            'It was scheduled for patient with ID ' || patient_id || '.'),
        'The type of visit is categorized as ''' || {trim_to_null("visit_type")} || '''.',
        'The visit follows the template ''' || {trim_to_null("visit_template")} || '''.',
        'The appointment was originally scheduled from ' || nullif({start_time}, '')
            || ' to ' || nullif({end_time}, '') || '.',
        coalesce(
            'The current status is ''' || {status}
                || ''' due to ''' || {trim_to_null("appointment_status_reason")} || '''.',
            'The appointment has a status of ''' || {status} || '''.'),
        'Additional comment noted: ''' || {trim_to_null("comment")} || '''.',
        'Internal appointment ID is ' || nullif({appointment_id}::VARCHAR, '') || '.',
        'Patient medical record number (MRN): ' || nullif(patient_mrn, '') || '.')"""


def hashed_sparse_vector_sql(texts_sql: str, key: str) -> str:
    """Return SQL that feature-hashes each row's ``text`` into a sparse unit vector.

    Each non-zero component becomes one (``position``, ``x``) row.
    """
    return f"""(
        SELECT {key}, position, total / sqrt(sum(total * total) OVER (PARTITION BY {key})) AS x
        FROM (
            SELECT {key}, ('0x' || digest[1:8])::BIGINT % 384 AS position,
                   sum(1 - 2 * (('0x' || digest[9:9])::INT % 2))::DOUBLE AS total
            FROM (SELECT {key}, md5(unnest({words("text")})) AS digest FROM {texts_sql})
            GROUP BY ALL HAVING total != 0))"""


def to_dense_vector_sql(sparse_sql: str, key: str) -> str:
    """Return SQL that collects (``position``, ``x``) rows into one dense ``vector`` per key."""
    return f"""(
        SELECT {key}, [coalesce(xs[list_position(positions, i)], 0) FOR i IN range(384)] AS vector
        FROM (SELECT {key}, list(position) AS positions, list(x) AS xs
              FROM {sparse_sql} GROUP BY ALL))"""
