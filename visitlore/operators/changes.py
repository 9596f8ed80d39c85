"""Decode, filter and apply change data capture (CDC) messages, or derive them from snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlore.functions.binding import let, with_column_evaluated_once
from visitlore.functions.json_values import (
    allow_duplicate_keys,
    has_keys,
    integer_member,
    member,
    parse_object,
    string_member,
)
from visitlore.functions.times import from_epoch_millis, to_epoch_millis
from visitlore.operators.merge import latest_per_key, apply_changes
from visitlore.schemas import (
    DATABASE,
    SCHEDULING_SCHEMAS,
    TOPIC_PREFIX,
    to_struct_ddl,
    topic_of,
)
from visitlore.sources.tables import Tables

# Types that JSON lacks, mapped to their wire type in a row image and the function that decodes it.
_WIRE_TYPES = {
    "timestamp_ntz": ("bigint", from_epoch_millis),
    "date": ("int", F.date_from_unix_date),
}


def filter_topics(messages: DataFrame, *topics: str) -> DataFrame:
    return messages.filter(F.col("topic").isin(*topics))


def unwrap_messages(messages: DataFrame) -> DataFrame:
    """Add each message's parsed ``event`` (a variant) and its envelope ``shape``.

    A ``wrapped`` message has the event as its non-empty payload, and a ``bare`` one is the event.
    Anything other than a single complete JSON object is ``unreadable`` and has a null event.
    """

    def unwrap(root: Column) -> Column:
        def tag_event(shape: str, event: Column) -> Column:
            return F.struct(F.lit(shape).alias("shape"), event.alias("event"))

        return (
            F.when(root.isNull(), tag_event("unreadable", root))
            .when(
                has_keys(root, "payload"), tag_event("wrapped", member(root, "payload"))
            )
            .otherwise(tag_event("bare", root))
        )

    event = let(parse_object(F.col("value")), unwrap)
    return allow_duplicate_keys(messages).select("*", F.inline(F.array(event)))


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Return each distinct message's shape, operation, source and before/after image flags."""
    event = F.col("event")
    return (
        unwrap_messages(messages)
        .select(
            "seq",
            "shape",
            string_member(event, "op").alias("op"),
            string_member(event, "source.db").alias("source_db"),
            string_member(event, "source.table").alias("source_table"),
            has_keys(event, "before").alias("has_before"),
            has_keys(event, "after").alias("has_after"),
        )
        .distinct()
    )


def apply_capture_filter(
    messages: DataFrame,
    databases: Sequence[str] = (DATABASE,),
    tables: Sequence[str] = ("appointment_summary",),
    skipped_ops: Sequence[str] = ("d",),
    topic_prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Return distinct row changes for the given databases and tables, with their target topics.

    Schema changes and ``skipped_ops`` are filtered out. Events with no operation are kept.
    """
    event = F.col("event")
    op, database, table = (
        string_member(event, path) for path in ("op", "source.db", "source.table")
    )
    return (
        unwrap_messages(messages)
        .filter(database.isin(list(databases)) & table.isin(list(tables)))
        .filter(
            (op.isNull() | ~op.isin(list(skipped_ops))) & member(event, "ddl").isNull()
        )
        .select(
            "seq",
            op.alias("op"),
            integer_member(event, "ts_ms").alias("ts_ms"),
            F.concat_ws(".", F.lit(topic_prefix), database, table).alias(
                "target_topic"
            ),
        )
        .distinct()
    )


def latest_row_changes(messages: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Return the latest change per ``topic`` and ``id`` for the given scheduling tables.

    All tables are decoded in one pass, so the result has the union of their columns plus ``seq``
    and ``deleted``. Deletes identify the row by the before image; all other events carry the full
    new row in the after image. Events without a row ID are dropped.
    """
    columns = {
        name: dtype
        for table in tables
        for name, dtype in SCHEDULING_SCHEMAS[table].items()
    }
    wire_schema = to_struct_ddl(
        {name: _WIRE_TYPES.get(dtype, (dtype,))[0] for name, dtype in columns.items()}
    )
    events = unwrap_messages(filter_topics(messages, *map(topic_of, tables)))
    events = events.withColumn("deleted", is_delete(F.col("event")))
    image = F.when(
        F.col("deleted"), F.try_variant_get("event", "$.before", wire_schema)
    ).otherwise(F.try_variant_get("event", "$.after", wire_schema))
    typed_columns = (
        (
            _WIRE_TYPES[dtype][1](F.col(f"image.{name}")).alias(name)
            if dtype in _WIRE_TYPES
            else f"image.{name}"
        )
        for name, dtype in columns.items()
    )
    changes = with_column_evaluated_once(events, "image", image).filter(
        "image.id IS NOT NULL"
    )
    return latest_per_key(
        changes.select("topic", *typed_columns, "seq", "deleted"), ["topic", "id"]
    )


def changes_for_table(changes: DataFrame, table: str) -> DataFrame:
    """Filter the output of ``latest_row_changes`` to one table."""
    return changes.filter(f"topic = '{topic_of(table)}'")


def apply_row_changes(snapshot: Tables, changes: DataFrame) -> Tables:
    """Merge the output of ``latest_row_changes`` into each table of the snapshot."""
    return {
        name: apply_changes(df, changes_for_table(changes, name), ["id"])
        for name, df in snapshot.items()
    }


def enrolment_changes(messages: DataFrame) -> DataFrame:
    """Return changes to the keyless ``study_subject`` table as row count deltas in ``copies``.

    Each non-empty after image counts as +1, and each non-empty before image as -1.
    """
    event = F.col("event")
    row_schema = to_struct_ddl(SCHEDULING_SCHEMAS["study_subject"])
    images = (
        F.when(
            has_keys(event, side),
            F.try_variant_get(event, f"$.{side}", row_schema).withField(
                "copies", F.lit(delta)
            ),
        )
        for side, delta in (("before", -1), ("after", 1))
    )
    return (
        unwrap_messages(filter_topics(messages, topic_of("study_subject")))
        .select("seq", F.inline(F.array_compact(F.array(*images))))
        .distinct()
    )


def current_enrolments(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes and return one row per remaining enrolment, with its count in ``copies``."""
    counted = (
        snapshot
        if "copies" in snapshot.columns
        else snapshot.withColumn("copies", F.lit(1))
    )
    return (
        counted.unionByName(changes.select("study", "subject", "copies"))
        .groupBy("study", "subject")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )


def is_delete(event: Column) -> Column:
    return string_member(event, "op").eqNullSafe("d")


def difference(
    old: DataFrame, new: DataFrame, key: Sequence[str], never_null: Sequence[str] = ()
) -> DataFrame:
    """Diff two snapshots of a table into change events (``op``, ``before``, ``after``).

    Unchanged rows produce no event, and the join is null-safe. ``never_null`` lists key columns
    with no nulls in ``old``; if ``old`` is already partitioned by such a key, it is not reshuffled.
    """
    before = old.select(*key, F.struct(*new.columns).alias("before"))
    after = new.select(F.struct(*new.columns).alias("after"))
    join_condition = " AND ".join(
        f"{c} {'=' if c in never_null else '<=>'} after.{c}" for c in key
    )
    return (
        before.join(after, F.expr(join_condition), "full")
        .filter("NOT (before <=> after)")
        .selectExpr(
            "CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END AS op",
            "before",
            "after",
        )
    )


def as_upserts(events: DataFrame, seq: int) -> DataFrame:
    """Convert ``difference`` events to upsert and delete rows for a keyed table."""
    rows = events.selectExpr("coalesce(after, before) AS row", "op")
    return rows.selectExpr("row.*", f"{seq}L AS seq", "op = 'd' AS deleted")


def with_message(events: DataFrame, table: str) -> DataFrame:
    """Add the ``topic`` and JSON ``value`` columns needed to publish ``difference`` events.

    The ``logged_at`` column, if present, becomes the message's ``ts_ms``.
    """
    serializers = {"timestamp_ntz": to_epoch_millis, "date": F.unix_date}
    columns = events.select("after.*").dtypes

    def serialize_image(side: str) -> Column:
        row = F.col(side)
        for name, dtype in columns:
            if dtype in serializers:
                row = row.withField(name, serializers[dtype](F.col(f"{side}.{name}")))
        return row.alias(side)

    source = F.struct(F.lit(DATABASE).alias("db"), F.lit(table).alias("table")).alias(
        "source"
    )
    event = F.struct(serialize_image("before"), serialize_image("after"), source, "op")
    if "logged_at" in events.columns:
        event = event.withField("ts_ms", to_epoch_millis(F.col("logged_at")))
    return events.withColumns(
        {
            "topic": F.lit(topic_of(table)),
            "value": F.to_json(event, {"ignoreNullFields": "false"}),
        }
    )
