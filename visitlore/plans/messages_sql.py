"""DuckDB reference queries for the change log jobs."""

from visitlore.plans.shared_sql import (
    document,
    is_nonempty_object_sql,
    json_integer,
    json_object,
    json_string,
    format_long_datetime_sql,
    shown_millis,
)
from visitlore.schemas import RECORD_SCHEMA, SUMMARY_TOPIC


def record_key_sql(row_image: str) -> str:
    id_expr = f"({row_image} -> '$.appointment_id')"
    return f"""if(json_type({id_expr}) = 'ARRAY',
        nullif(array_to_string({id_expr} ->> '$[*]', '_'), ''), {row_image} ->> '$.appointment_id')"""


def format_time_sql(column: str) -> str:
    return f"coalesce({shown_millis(column)}, after ->> '$.{column}')"


EVENTS_SQL = f"""(
    SELECT *, if(shape = 'wrapped', top -> '$.payload', top) AS event
    FROM (
        SELECT *, CASE WHEN top IS NULL THEN 'unreadable'
                       WHEN {is_nonempty_object_sql("top -> '$.payload'")} THEN 'wrapped'
                       ELSE 'bare' END AS shape
        FROM (SELECT *, {json_object("value")} AS top
              FROM (SELECT *, count(*) AS deliveries FROM change_message GROUP BY ALL))))"""

_TYPED_FIELD_EXPRS = ", ".join(
    f"{(json_integer if data_type == 'bigint' else json_string)('after', name)} AS {name}"
    for name, data_type in RECORD_SCHEMA.items()
)
_START = format_time_sql("scheduled_start_time")
_END = format_time_sql("scheduled_end_time")

SUMMARY_EVENTS_SQL = f"""(
    SELECT *, {document("record_id", _START, _END)} AS document
    FROM (SELECT *, {record_key_sql("after")} AS record_id, {_TYPED_FIELD_EXPRS}
          FROM (SELECT *, event -> '$.after' AS after, event -> '$.before' AS before
                FROM {EVENTS_SQL} WHERE topic = '{SUMMARY_TOPIC}')))"""

LATEST_WRITES_SQL = f"""(
    SELECT * REPLACE (sum(deliveries) OVER (PARTITION BY record_id)::BIGINT AS deliveries)
    FROM {SUMMARY_EVENTS_SQL} WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq DESC) = 1)"""

ENVELOPES_SQL = f"""
SELECT seq, shape, event ->> '$.op' AS op,
       event ->> '$.source.db' AS source_db, event ->> '$.source.table' AS source_table,
       {is_nonempty_object_sql("event -> '$.before'")} AS has_before,
       {is_nonempty_object_sql("event -> '$.after'")} AS has_after
FROM {EVENTS_SQL}
"""

CAPTURED_EVENTS_SQL = f"""
SELECT seq, event ->> '$.op' AS op, (event ->> '$.ts_ms')::BIGINT AS ts_ms,
       'appointments.scheduler.appointment_summary' AS target_topic
FROM {EVENTS_SQL}
WHERE (event ->> '$.source.db') = 'scheduler'
  AND (event ->> '$.source.table') = 'appointment_summary'
  AND (event ->> '$.op') IS DISTINCT FROM 'd' AND NOT json_exists(event, '$.ddl')
"""

AFTER_ROWS_SQL = f"SELECT seq, {', '.join(RECORD_SCHEMA)} FROM {SUMMARY_EVENTS_SQL} WHERE {is_nonempty_object_sql('after')}"

START_TIMES_SQL = rf"""
SELECT seq, {_START} AS index_time,
       coalesce(if(regexp_full_match(given, '\d{{4}}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?'),
                   {format_long_datetime_sql("try_strptime(given, '%Y-%m-%d %H:%M:%S')")}, NULL),
                given) AS training_time
FROM (SELECT *, after ->> '$.scheduled_start_time' AS given FROM {SUMMARY_EVENTS_SQL})
WHERE given IS NOT NULL
"""

OUTCOMES_SQL = f"""
SELECT seq, record_id,
       CASE WHEN reason IS NULL THEN 'stored'
            WHEN reason IN ('unreadable', 'no_id') THEN 'failed'
            ELSE 'skipped' END AS outcome, reason
FROM (SELECT *, CASE WHEN event IS NULL THEN 'unreadable'
                     WHEN NOT {is_nonempty_object_sql("after")} THEN 'no_after'
                     WHEN document = '' THEN 'blank_text'
                     WHEN record_id IS NULL THEN 'no_id' END AS reason
      FROM {SUMMARY_EVENTS_SQL})
"""

LANDED_MESSAGES_SQL = f"""
SELECT DISTINCT seq, logged_at, value FROM change_message WHERE topic = '{SUMMARY_TOPIC}'
"""

DAILY_OUTCOMES_SQL = f"""
SELECT logged_at::DATE AS log_date, outcome, reason,
       count(*) AS n_messages, min(seq) AS first_seq, max(seq) AS last_seq
FROM ({OUTCOMES_SQL}) JOIN ({LANDED_MESSAGES_SQL}) USING (seq) GROUP BY ALL
"""

LATEST_RECORDS_SQL = f"SELECT record_id, seq, {', '.join(list(RECORD_SCHEMA)[1:])} FROM {LATEST_WRITES_SQL}"

_CONTENT_FIELD_EXPRS = ", ".join(
    f"coalesce((after -> '$.{name}')::VARCHAR, 'null')"
    for name in list(RECORD_SCHEMA)[1:]
)

REDUNDANT_WRITES_SQL = f"""
SELECT record_id, count(*) AS n_writes, count(*) FILTER (restates) AS n_redundant,
       max(seq) FILTER (NOT restates) AS last_change_seq
FROM (SELECT *, content IS NOT DISTINCT FROM
                lag(content) OVER (PARTITION BY record_id ORDER BY seq) AS restates
      FROM (SELECT record_id, seq, [{_CONTENT_FIELD_EXPRS}] AS content
            FROM {SUMMARY_EVENTS_SQL} WHERE record_id IS NOT NULL))
GROUP BY ALL
"""
