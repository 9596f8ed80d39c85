"""Jobs that parse, ingest and audit the CDC log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlore.operators import changes, records
from visitlore.plans.inputs import read_messages
from visitlore.schemas import SUMMARY_TOPIC
from visitlore.sources.stored import save
from visitlore.sources.tables import read_table
from visitlore.sources.workspace import make_unique_path
from visitlore.streaming.landing import DeadLetterSink, TopicLandingSink
from visitlore.streaming.subscription import CATCH_UP, Subscription


def cdc_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CDC envelope of every message, wrapped or unwrapped.

    There is one row per distinct message across all topics, with its format, operation and source
    and whether it has row images. Truncated messages are not partially parsed.
    """
    return changes.parse_envelopes(read_messages(spark, data_dir))


def cdc_capture_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to appointment summary events, excluding deletes and schema changes.

    This applies the CDC connector's rules to a raw log. Events are filtered on their source
    metadata, not on the topic they arrived on, and each row includes its target topic.
    """
    return changes.apply_capture_filter(read_messages(spark, data_dir))


def cdc_after_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the summary topic into a typed row history.

    Every version of an appointment is kept, with times in epoch milliseconds. A field of the wrong
    JSON type becomes null without affecting the other fields.
    """
    return records.after_rows(read_messages(spark, data_dir))


def format_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each summary event's start time as it appears in documents and training passages.

    Documents format epoch milliseconds and leave strings unchanged; passages do the reverse. The
    two columns reveal where the encoder sees different formats in training and in serving.
    """
    return records.start_times(read_messages(spark, data_dir))


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the indexer stores, skips or fails each summary message, and why.

    A message fails if it is ``unreadable`` or has ``no_id``, and is skipped if it has ``no_after``
    image or renders as ``blank_text``. Nothing is written, so this is a dry run of the indexer.
    """
    outcomes = records.outcome_log(
        records.summary_events(read_messages(spark, data_dir))
    )
    return outcomes.select("seq", "record_id", "outcome", "reason").distinct()


def record_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest source row for each record ID.

    The IDs 7, "7" and [7] identify the same record. As in the indexer, the entire row with the
    highest ``seq`` is kept and deletes are ignored.
    """
    latest = records.latest_writes(
        records.summary_events(read_messages(spark, data_dir))
    )
    lookup = latest.select("record_id", "seq", *records.typed_fields()).drop(
        "appointment_id"
    )
    return save(lookup, f"{output_dir or make_unique_path(spark, 'lookup')}/records")


def redundant_write_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each record's no-op writes, which leave the row unchanged and need no new embedding.

    A source that rewrites its whole summary on every change sends mostly no-op writes.
    ``last_change_seq`` identifies the last write that changed the record.
    """
    seq_span = records.stretch_span(read_table(spark, data_dir, "change_message"))
    events = records.summary_events(read_messages(spark, data_dir))
    return records.redundant_writes(events, seq_span)


def change_topic_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = CATCH_UP,
) -> DataFrame:
    """Ingest each raw summary topic message exactly once, starting from the earliest offset.

    Values are not parsed, so malformed messages are stored too. The landing table persists beyond
    the broker's retention period and can be replayed.
    """
    output_dir = output_dir or make_unique_path(spark, "landing")
    sink = TopicLandingSink(spark, f"{output_dir}/messages")
    subscription.follow(
        spark, data_dir, [SUMMARY_TOPIC], sink, f"{output_dir}/landing_progress"
    )
    return sink.table.read()


def stream_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = CATCH_UP,
) -> DataFrame:
    """Quarantine the summary messages that cannot be stored, and return daily outcome counts.

    The ``dead_letters`` table holds each message's raw value and reason from ``ingest_outcomes``.
    Duplicates are counted once, and late messages are counted on the day they were logged.
    """
    output_dir = output_dir or make_unique_path(spark, "quarantine")
    sink = DeadLetterSink(spark, output_dir)
    checkpoint_dir = f"{output_dir}/quarantine_progress"
    subscription.follow(spark, data_dir, [SUMMARY_TOPIC], sink, checkpoint_dir)
    return sink.daily_counts()
