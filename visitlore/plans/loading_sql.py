"""DuckDB reference queries for the loading jobs."""

from visitlore.plans.messages_sql import EVENTS_SQL
from visitlore.plans.shared_sql import is_nonempty_object_sql
from visitlore.schemas import LOOKUP_KINDS, SCHEDULING_SCHEMAS, topic_of

_JSON_CAST_TEMPLATES = {
    "bigint": "({})::BIGINT",
    "string": "({})",
    "date": "DATE '1970-01-01' + ({})::INT",
    "timestamp_ntz": "epoch_ms(({})::BIGINT)",
}

_CURRENT_ENROLMENTS_SQL = f"""(
    SELECT study, subject, unnest(range(sum(copies)::BIGINT)) AS copy
    FROM (
        SELECT study, subject, 1 AS copies FROM study_subject
        UNION ALL
        SELECT (image ->> '$.study')::BIGINT, (image ->> '$.subject')::BIGINT, copies
        FROM (SELECT unnest([event -> '$.before', event -> '$.after']) AS image,
                     unnest([-1, 1]) AS copies
              FROM {EVENTS_SQL} WHERE topic = '{topic_of("study_subject")}')
        WHERE {is_nonempty_object_sql("image")})
    GROUP BY study, subject)"""


def snapshot_table_sql(name: str) -> str:
    if name in LOOKUP_KINDS:
        return f"(SELECT id, name FROM lookup_name WHERE kind = '{name}')"
    return name


def current_table_sql(name: str) -> str:
    """Build a subquery for a scheduling table with all of its CDC events applied."""
    if name == "study_subject":
        return _CURRENT_ENROLMENTS_SQL
    columns = ", ".join(
        _JSON_CAST_TEMPLATES[data_type].format(f"image ->> '$.{column}'")
        for column, data_type in SCHEDULING_SCHEMAS[name].items()
    )
    return f"""(
        WITH images AS (
            SELECT seq, (event ->> '$.op') IS NOT DISTINCT FROM 'd' AS deleted,
                   if(deleted, event -> '$.before', event -> '$.after') AS image,
                   (image ->> '$.id')::BIGINT AS id
            FROM {EVENTS_SQL} WHERE topic = '{topic_of(name)}'
        ), newest AS (
            SELECT * FROM images WHERE id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
        SELECT *, NULL::BIGINT AS last_seq FROM {snapshot_table_sql(name)} ANTI JOIN newest USING (id)
        UNION ALL SELECT {columns}, seq FROM newest WHERE NOT deleted)"""


def _table_stats_sql(name: str) -> str:
    id_expr = "id" if "id" in SCHEDULING_SCHEMAS[name] else "NULL::BIGINT"
    null_count_expr = " + ".join(
        f"count(*) - count({column})" for column in SCHEDULING_SCHEMAS[name]
    )
    return f"""SELECT '{name}' AS table_name, count(*) AS n_rows, {null_count_expr} AS n_null_values,
        min({id_expr}) AS min_id, max({id_expr}) AS max_id FROM {snapshot_table_sql(name)}"""


TABLE_STATS_SQL = " UNION ALL ".join(map(_table_stats_sql, SCHEDULING_SCHEMAS))

CURRENT_VISITS_SQL = f"SELECT * FROM {current_table_sql('booked_visit')}"
