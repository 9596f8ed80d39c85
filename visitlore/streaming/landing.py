"""Deduplicating streaming sinks for raw messages, dead letters and answers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlore.operators import answers, records
from visitlore.operators.balance import broadcast_limit, spread
from visitlore.operators.changes import filter_topics
from visitlore.schemas import SUMMARY_TOPIC
from visitlore.sources.stored import StoredTable

_KEY_BYTES = 16


def deduplicate_new_rows(
    batch_df: DataFrame, table: StoredTable, key: str
) -> DataFrame:
    """Deduplicate a batch by key and drop keys already in the table, regardless of their age.

    The table is the only state, so no watermark limits how late a duplicate can arrive. Only the
    key column is read, and only from row groups that overlap the batch's key range. Small batches
    are broadcast to avoid shuffling the table.
    """
    deduped_df = batch_df.dropDuplicates([key])
    if not table.exists():
        return deduped_df
    n_rows, min_key, max_key = batch_df.agg(
        F.count("*"), F.min(key), F.max(key)
    ).first()
    existing_keys = (
        table.read().select(key).filter(F.col(key).between(min_key, max_key))
    )
    if n_rows * _KEY_BYTES <= broadcast_limit(batch_df.sparkSession):
        existing_keys = existing_keys.join(
            F.broadcast(batch_df.select(key)), key, "left_semi"
        )
    return deduped_df.join(existing_keys, key, "left_anti")


class TopicLandingSink:
    """Appends a topic's raw messages to a landing table, deduplicated by ``seq``."""

    def __init__(self, spark: SparkSession, path: str, topic: str = SUMMARY_TOPIC):
        self.topic = topic
        self.table = StoredTable(
            spark, path, "seq bigint, logged_at timestamp_ntz, value string"
        )

    def __call__(self, messages: DataFrame, tag: str) -> None:
        topic_messages = filter_topics(messages, self.topic).select(
            "seq", "logged_at", "value"
        )
        self.table.append(deduplicate_new_rows(topic_messages, self.table, "seq"), tag)


class DeadLetterSink:
    """Quarantines summary messages that cannot be indexed, and tracks daily counts per outcome."""

    def __init__(self, spark: SparkSession, folder: str):
        self.outcomes = StoredTable(spark, f"{folder}/outcomes", records.LOG_SCHEMA)
        self.letters = StoredTable(spark, f"{folder}/dead_letters", records.LOG_SCHEMA)
        self._counts = StoredTable(
            spark,
            f"{folder}/daily_counts",
            "log_date date, outcome string, reason string, n_messages bigint, first_seq bigint, "
            "last_seq bigint",
        )

    def __call__(self, messages: DataFrame, tag: str) -> None:
        new_messages = deduplicate_new_rows(
            filter_topics(messages, SUMMARY_TOPIC), self.outcomes, "seq"
        )
        self.outcomes.append(
            records.outcome_log(records.summary_events(spread(new_messages))), tag
        )
        batch_outcomes = self.outcomes.written_by(tag)
        self.letters.append(batch_outcomes.filter("outcome != 'stored'"), tag)
        per_message_counts = batch_outcomes.selectExpr(
            "to_date(logged_at) AS log_date",
            "outcome",
            "reason",
            "1L AS n_messages",
            "seq AS first_seq",
            "seq AS last_seq",
        )
        self._counts.append(_aggregate_outcome_counts(per_message_counts), tag)

    def daily_counts(self) -> DataFrame:
        return _aggregate_outcome_counts(self._counts.read())


class AnswerLog:
    """Answers each request once, using the entries that are current when its batch runs.

    ``options`` (generator, encoder, etc.) are forwarded to ``answers.answer``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        entries: Callable[[], DataFrame],
        **options,
    ):
        self.entries = entries
        self.options = options
        self.table = StoredTable(spark, path, answers.ANSWER_SCHEMA)

    def __call__(self, requests: DataFrame, tag: str) -> None:
        if self.table.has(tag):
            return
        new_requests = deduplicate_new_rows(requests, self.table, "prompt_id").persist()
        try:
            self.table.append(
                answers.answer(new_requests, self.entries(), **self.options), tag
            )
        finally:
            new_requests.unpersist()


def _aggregate_outcome_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("log_date", "outcome", "reason").agg(
        F.expr("sum(n_messages) AS n_messages"),
        F.expr("min(first_seq) AS first_seq"),
        F.expr("max(last_seq) AS last_seq"),
    )
