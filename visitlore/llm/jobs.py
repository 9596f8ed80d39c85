"""Jobs that run the corpus operators on a data directory's tables with production settings.

Each job covers every row of its table and reports digests and counts small enough to compare
between runs. The operators themselves return the texts, token ids, spans and files.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitlore.functions.binding import with_column_evaluated_once
from visitlore.llm import (
    archives,
    bpe,
    chat,
    conversations,
    filter_audit,
    fingerprints,
    language,
    main_text,
    packing,
    quality,
    repeats,
    simhash,
    url_rules,
    warc,
)
from visitlore.llm.frames import limit_arrow_batch_size, null_to_empty
from visitlore.llm.json_rules import Schema
from visitlore.operators.balance import spread
from visitlore.sources.tables import table_path
from visitlore.sources.workspace import make_unique_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_REPEAT_BYTES = 100
SEQUENCE_TOKENS, END_ID = 1024, 2
URL_RULES = (
    ("org/", url_rules.ALLOW),
    ("example.org/es/", url_rules.BLOCK),
    ("example.org/en/1", url_rules.BLOCK),
    ("com/fr/", url_rules.ALLOW),
    ("com/de/", url_rules.BLOCK),
)


def read_texts(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a text table and limit the session's Arrow batch size."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, table_name))


def repartition_documents(docs: DataFrame) -> DataFrame:
    """Limit the Arrow batch size and use all cores, even if the files are too small to split."""
    limit_arrow_batch_size(docs.sparkSession)
    return spread(docs, "doc_id")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_documents(read_texts(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the multilingual vocabulary, and decode it again."""
    vocabulary = bpe.Vocabulary.from_ranks(
        _tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    encoded = with_column_evaluated_once(docs, "ids", bpe.encode("text", vocabulary))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.token_ids_to_bytes("ids"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well fingerprints distinguish a half-rewritten document from a different one.

    The edited text replaces the document's second half with the start of the next document.
    """
    docs = fingerprints.with_next_text(read_texts(spark, data_dir, "documents"))
    edited = docs.selectExpr("*", "length(text) AS n").selectExpr(
        "*", "left(text, n - int(n / 2)) || left(next_text, int(n / 2)) AS edited_text"
    )
    text_columns = {"own": "text", "edited": "edited_text", "next": "next_text"}
    fingerprint_columns = {
        name: fingerprints.fingerprint(text) for name, text in text_columns.items()
    }
    return edited.withColumns(fingerprint_columns).select(
        "doc_id",
        F.col("n").cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprints.fingerprint_to_hex("own").alias("fingerprint"),
        fingerprints.fingerprint_to_hex("edited").alias("edited_fingerprint"),
        fingerprints.containment("own", "edited").alias("near_edited"),
        fingerprints.containment("own", "next").alias("near_next"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents, then predict the language of every document."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    predicted = language.with_language(
        docs, language.fit_language_filters(docs.filter("NOT held_out"))
    )
    return predicted.select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure what passage deduplication removes from each document, keeping first occurrences."""
    annotated = repeats.with_repeats(
        read_documents(spark, data_dir), min_bytes=MIN_REPEAT_BYTES
    )
    n_bytes = F.octet_length(null_to_empty("text")).cast("long")
    return annotated.withColumn("kept", repeats.outside("text", "repeats")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the allow and block rules to each page's URL. URLs matching no rule are allowed."""
    rule_array = F.array(
        [F.struct(F.lit(rule), F.lit(verdict)) for rule, verdict in URL_RULES]
    )
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("rule", "verdict")
    )
    evaluated = url_rules.with_verdict(read_texts(spark, data_dir, "pages"), rules)
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality signals, probability of being good, and filter verdict."""
    scored = quality.with_quality(read_documents(spark, data_dir), columns=["doc_id"])
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_documents(spark, data_dir),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    steps_per_piece: float = packing.STEPS_PER_PIECE,
) -> DataFrame:
    """Pack all documents into training sequences, and report each piece's position and checksum."""
    pieces = build_token_pieces(read_documents(spark, data_dir), tokenizer_dir)
    return packing.pack(
        pieces.drop("ids"), SEQUENCE_TOKENS, steps_per_piece=steps_per_piece
    )


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, each with a checksum of its ``ids``."""
    vocabulary = bpe.Vocabulary.from_json(
        _tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    )
    pieces = packing.tokenize_into_pieces(docs, vocabulary, END_ID, SEQUENCE_TOKENS)
    return pieces.select(
        *pieces.drop("ids").columns, F.crc32("ids").alias("ids_crc32"), "ids"
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every page with payload deduplication, and report the records read back."""
    pages = read_texts(spark, data_dir, "pages")
    packages = archives.write_packages(
        pages, output_dir or make_unique_path(spark, "archives")
    )
    records = archives.read_records(archives.read_index(packages)).select(
        "record_type",
        "record_id",
        "refers_to",
        F.col("fields")[archives.ID_FIELD.lower()].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(F.isnull("error"), warc.payload_digest("payload"))
        .otherwise(F.raise_error(F.col("error")))
        .alias("payload_digest"),
    )
    return archives.resolve_revisits(
        records, ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == warc.REVISIT, F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def chat_transcripts(
    spark: SparkSession, data_dir: str, tools_file: str | None = None
) -> DataFrame:
    """Return each conversation as canonical JSON, with tool calls linked, ordered and validated.

    ``tools_file`` contains a JSON object mapping each tool name to its argument schema.
    """
    tools = json.loads(Path(tools_file).read_text()) if tools_file else {}
    return build_chat_transcripts(read_texts(spark, data_dir, "conversations"), tools)


def build_chat_transcripts(
    messages: DataFrame, tools: Mapping[str, Schema]
) -> DataFrame:
    """Build ``chat_transcripts`` output from messages, filling missing tool columns with null."""
    missing_fields = (
        f
        for f in StructType.fromDDL(chat.MESSAGES_SCHEMA)
        if f.name not in messages.columns
    )
    conformed = messages.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )
    return chat.build_transcripts(chat.format_messages(conformed, tools))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents removed per source under every ordering of five filters.

    A rejects short texts, B repetitive ones, C those with many capitals, D those with unwanted
    symbols, and E duplicates of an earlier text. The labels are used to count how many good and
    toxic documents are removed.
    """
    docs = read_documents(spark, data_dir).withColumn("text", null_to_empty("text"))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    conditions = [
        F.size(words) < 200,
        2 * F.size(F.array_distinct(words)).cast("long") < F.size(words),
        50 * F.regexp_count("text", F.lit("[A-Z]")).cast("long") > F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    flags = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    combinations = filter_audit.count_failure_combinations(
        docs, conditions, labels, flags
    )
    return filter_audit.compute_order_effects(combinations, "ABCDE")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with explicit article markup."""
    pages = read_texts(spark, data_dir, "pages")
    text = main_text.extract_main_text("html", main_text.fit_weights(pages))
    extracted = with_column_evaluated_once(spread(pages, "page_id"), "text", text)
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair every conversation at minimum cost, and report its errors and edits."""
    return conversations.report(
        conversations.repair(read_texts(spark, data_dir, "conversations"))
    )


# ROW_JOBS return one row per input row; GROUP_JOBS return results per group.
ROW_JOBS = (
    bpe_round_trip,
    fingerprint_likeness,
    language_predictions,
    repeated_passages,
    url_verdicts,
    quality_verdicts,
    near_duplicates,
    packed_pieces,
    archive_round_trip,
    page_texts,
)
GROUP_JOBS = (chat_transcripts, conversation_repairs, filter_interactions)
JOBS = (*ROW_JOBS, *GROUP_JOBS)


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
