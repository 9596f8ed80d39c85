"""Build, validate and audit vector collection entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlore.functions.times import to_epoch_millis
from visitlore.functions.vectors import is_valid_vector
from visitlore.operators.balance import linked, spread
from visitlore.operators.encoders import DEFAULT_ENCODER, Encoder, embed
from visitlore.operators.prose import index_text
from visitlore.operators.records import latest_writes, with_document, with_reason
from visitlore.operators.summaries import appointment_summary
from visitlore.schemas import EMBEDDING_DIM, RECORD_SCHEMA, RECORD_TIME_COLUMNS
from visitlore.sources.collection import COLLECTION_SCHEMA
from visitlore.sources.stored import as_initial_snapshot
from visitlore.sources.tables import Tables
from visitlore.sources.workspace import materialize


def summary_record() -> Column:
    """Pack an appointment summary row into the record struct used by entries and events."""
    return F.struct(
        *(
            to_epoch_millis(F.col(c)).alias(c) if c in RECORD_TIME_COLUMNS else c
            for c in RECORD_SCHEMA
        )
    )


def with_record_id(appointments: DataFrame) -> DataFrame:
    return appointments.withColumn(
        "record_id", F.expr("CAST(appointment_id AS string)")
    )


def with_summary_document(appointments: DataFrame) -> DataFrame:
    """Add ``record_id``, ``metadata`` and ``document`` columns to appointment summary rows."""
    with_metadata = with_record_id(appointments).withColumn(
        "metadata", summary_record()
    )
    return with_metadata.withColumn("document", index_text("metadata"))


def from_summary(changes: DataFrame, encoder: Encoder = DEFAULT_ENCODER) -> DataFrame:
    """Build collection rows from appointment summary rows that have ``seq`` and ``deleted``."""
    rendered = with_summary_document(changes).withColumn(
        "image", F.lit(None).cast("string")
    )
    return _embed_documents(rendered, encoder)


def from_events(
    events: DataFrame,
    encoder: Encoder = DEFAULT_ENCODER,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Build collection rows from the events that pass ``with_reason`` validation.

    Only the latest event per record is rendered and embedded. ``existing`` holds entries already
    embedded by this encoder; an unchanged document reuses its embedding under the new ``seq``.
    """
    latest = spread(latest_writes(with_reason(events).filter("reason IS NULL")), "seq")
    rendered = with_document(latest).withColumn("image", F.to_json("image"))
    if existing is None:
        return _embed_documents(rendered, encoder)

    rendered = materialize(rendered, "rendered")
    upserted_ids = materialize(
        rendered.filter("NOT deleted").select("record_id"), "ids"
    )
    join_keys = ["record_id", "document"]
    previous = linked(
        existing.select(*join_keys, "embedding"), "record_id", upserted_ids
    )
    previous = materialize(previous, "earlier")
    changed = _embed_documents(rendered.join(previous, join_keys, "left_anti"), encoder)
    return changed.unionByName(rendered.join(previous, join_keys))


def from_export(exported: DataFrame) -> DataFrame:
    """Convert exported entries to collection rows without changing their content."""
    return (
        as_initial_snapshot(exported)
        .withColumn("image", F.lit(None).cast("string"))
        .select(*COLLECTION_SCHEMA)
    )


def vector_status(width: int = EMBEDDING_DIM) -> Column:
    """Return ``stored`` if ``embedding`` is valid for this width, else the rejection reason."""
    return (
        F.when(F.isnull("embedding"), "missing")
        .when(F.size("embedding") != width, "wrong_width")
        .when(~is_valid_vector("embedding", width), "not_finite")
        .otherwise("stored")
    )


def detect_drift(entries: DataFrame, appointments: DataFrame) -> DataFrame:
    """Compare the collection with the summary and return each record's state and stale fields."""
    expected = appointments.select(
        F.expr("CAST(appointment_id AS string) AS record_id"),
        summary_record().alias("expected"),
    )
    stored = entries.selectExpr("record_id", "metadata", "true AS is_stored")
    field_diffs_sql = ", ".join(
        f"if(expected.{name} <=> metadata.{name}, NULL, '{name}')"
        for name in sorted(RECORD_SCHEMA)
    )
    return (
        expected.join(stored, "record_id", "full")
        .withColumn(
            "changed_fields",
            F.expr(f"""if(is_stored AND expected IS NOT NULL,
                       array_compact(array({field_diffs_sql})), array())"""),
        )
        .selectExpr(
            "record_id",
            """CASE WHEN is_stored IS NULL THEN 'missing'
                    WHEN expected IS NULL THEN 'orphan'
                    WHEN size(changed_fields) > 0 THEN 'stale'
                    ELSE 'current' END AS state""",
            "changed_fields",
        )
    )


def changes_since(snapshot: Tables, entries: DataFrame) -> DataFrame:
    """Label each document with its ``change`` since the collection's initial snapshot.

    Only entries upserted since the snapshot are compared, against their re-rendered originals.
    """
    upserted = entries.filter("seq IS NOT NULL")
    upserted_ids = upserted.selectExpr("metadata.appointment_id AS id")
    visits = snapshot["booked_visit"].join(upserted_ids, "id", "left_semi")
    originals = with_summary_document(
        appointment_summary({**snapshot, "booked_visit": visits})
    )
    compared = upserted.join(
        originals.selectExpr("record_id", "document AS original"), "record_id", "left"
    ).selectExpr(
        "record_id",
        "document",
        """CASE WHEN original IS NULL THEN 'new'
                WHEN original = document THEN 'same'
                ELSE 'rewritten' END AS change""",
    )
    unchanged = entries.filter("seq IS NULL").selectExpr(
        "record_id", "document", "'same' AS change"
    )
    return unchanged.unionByName(compared)


def _embed_documents(rendered: DataFrame, encoder: Encoder) -> DataFrame:
    """Embed each document. Tombstones retain only the deleted row's id, not its content."""
    content_cols = ("document", "metadata", "image")
    return (
        rendered.withColumns(
            {name: F.expr(f"if(deleted, NULL, {name})") for name in content_cols}
        )
        .withColumn("embedding", embed("document", encoder))
        .select(*COLLECTION_SCHEMA)
    )
