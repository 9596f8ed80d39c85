"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its result
is written to Parquet and read back, so losing an executor never recomputes an earlier stage.

No stage truncates long texts, and empty input produces empty output. All stages but the last pass
extra columns through unchanged, regardless of their names; the last stage ignores them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlore.llm import jobs, language, packing, quality, repeats, simhash
from visitlore.llm.frames import stage_final_result


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus.

    Null and empty texts contain no letters and are dropped. Documents tied between languages are
    kept, duplicate rows get the same result, and unlabelled rows are classified like any other.
    """
    return language.filter_identified(
        jobs.repartition_documents(docs), language.fit_language_filters(docs)
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or classified as low quality.

    Null and empty texts count as too short. Duplicate rows get the same result, documents with a
    quality probability of exactly 0.5 are kept, and nulls in other columns have no effect.
    """
    return quality.filter_by_quality(jobs.repartition_documents(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near-duplicates.

    Null, empty and blank texts form one group. Null ids sort last, ties on id are broken by text
    hash, and identical rows are deduplicated.
    """
    return simhash.drop_near_duplicates(
        jobs.repartition_documents(docs),
        shingle_words=jobs.SHINGLE_WORDS,
        max_distance=jobs.MAX_BIT_DISTANCE,
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occurred earlier, and drop documents that contain nothing else.

    Null and empty texts pass through unchanged. Duplicate rows count as one document, null ids
    sort last, and ties on id are broken by hash. ``n_chars`` is recomputed.
    """
    deduped_df = repeats.remove_repeats(
        jobs.repartition_documents(docs), min_bytes=jobs.MIN_REPEAT_BYTES
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece of token ids a position in a training sequence.

    A null or empty text yields only the end-of-text token. Every row is packed, including those
    with null or duplicate ids, and pieces of equal length are interchangeable.
    """
    return packing.pack(
        jobs.build_token_pieces(jobs.repartition_documents(docs)), jobs.SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory and return the packed pieces.

    Use ``packing.build_sequences`` to combine them into one row per training sequence.
    """
    docs = jobs.read_texts(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage_final_result(spark, partial(stage_fn, spark, docs, sf_dir), name)
    return docs
