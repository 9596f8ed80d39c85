"""Readers for input tables shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlore.operators import balance, grading, retrieval
from visitlore.operators.encoders import Encoder
from visitlore.operators.summaries import APPOINTMENT
from visitlore.sources.collection import VectorCollection
from visitlore.sources.stored import KeyedTable
from visitlore.sources.tables import read_scheduling, read_table
from visitlore.sources.workspace import materialize


def read_appointments(
    spark: SparkSession,
    data_dir: str,
    spread: bool = False,
    summary_dir: str | None = None,
) -> DataFrame:
    """Read the maintained appointment summary from ``summary_dir`` if given, or compute the
    summary from the snapshot."""
    if not summary_dir:
        return APPOINTMENT.build(
            read_scheduling(spark, data_dir, APPOINTMENT.sources, spread)
        )
    table = KeyedTable(spark, f"{summary_dir}/{APPOINTMENT.name}", APPOINTMENT.key)
    appointments = table.required().current().drop("seq")
    return balance.spread(appointments, *APPOINTMENT.key) if spread else appointments


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.spread(read_table(spark, data_dir, "change_message"))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_request")


def read_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieval.valid_prompts(read_requests(spark, data_dir))


def read_entries(
    spark: SparkSession,
    data_dir: str,
    collection_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Read the searchable entries from ``collection_dir`` if given, or from the exported table."""
    if collection_dir:
        return VectorCollection(spark, collection_dir, encoder).searchable()
    return read_table(spark, data_dir, "vector_entry")


def read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the annotated questions with their conditions and ground-truth record counts."""
    questions = grading.annotated_questions(
        read_requests(spark, data_dir), read_table(spark, data_dir, "study")
    )
    questions_with_counts = grading.with_true_counts(
        questions, read_entries(spark, data_dir)
    )
    return materialize(questions_with_counts, "questions")
