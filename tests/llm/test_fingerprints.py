import hashlib
from collections import Counter

import pytest
import xxhash

from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    write_table_dir,
    generate_prose,
    table,
    with_conflicting_columns,
)
from visitlore.llm import jobs
from visitlore.llm.fingerprints import containment, fingerprint, with_next_text


def reference_chunks(text):
    chunks = set()
    chunk = bytearray()
    rolling_hash = 0
    for byte in text.encode():
        chunk.append(byte)
        rolling_hash = (
            (rolling_hash << 2) + xxhash.xxh32_intdigest(bytes([byte]))
        ) % 2**32
        divisor = 128 if len(chunk) <= 64 else 32
        if len(chunk) >= 16 and rolling_hash < 2**32 // divisor or len(chunk) == 256:
            chunks.add(bytes(chunk))
            chunk.clear()
    return (chunks | {bytes(chunk)}) - {b""}


def reference_containment(text, other):
    chunks = reference_chunks(text)
    other_chunks = reference_chunks(other)
    return (
        sum(map(len, chunks & other_chunks)) / sum(map(len, chunks))
        if chunks
        else float(not other_chunks)
    )


def test_similarity_matches_bytewise_reference_chunker(spark, tiny_dir, tmp_path):
    texts = [row["text"] for row in table(tiny_dir, "documents")]
    texts += [*EDGE_CASE_TEXTS, *texts[:3], "z" * 2_000, generate_prose(0, 60_000)]
    docs = spark.createDataFrame(
        [(7 * i - 50, text) for i, text in enumerate(texts)], DOCS_SCHEMA
    )
    docs = with_conflicting_columns(docs, "order", "range", "lent", "next_text", "n")
    rows = sorted(
        jobs.fingerprint_likeness(spark, write_table_dir(docs, tmp_path)).collect()
    )

    texts = [text or "" for text in texts]
    for row, text, next_text in zip(rows, texts, [texts[-1], *texts[:-1]], strict=True):
        edited = text[: len(text) - len(text) // 2] + next_text[: len(text) // 2]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert len(row.fingerprint) == 16 * len(reference_chunks(text))
        assert row.near_edited == pytest.approx(reference_containment(text, edited))
        assert row.near_next == pytest.approx(reference_containment(text, next_text))
    fingerprints = [row.fingerprint for row in rows]
    assert (
        len(set(fingerprints)) == len(set(texts)) == len(set(zip(fingerprints, texts)))
    )


def test_containment_detects_shifted_text(spark):
    text = generate_prose(1, 2_000)
    pair = spark.createDataFrame(
        [(text, f"x{text} {generate_prose(2, 6_000)}")], ["part", "whole"]
    )
    part = fingerprint("part")
    whole = fingerprint("whole")
    part_in_whole, whole_in_part = pair.select(
        containment(part, whole), containment(whole, part)
    ).first()
    assert part_in_whole > 0.95 and 0.2 < whole_in_part < 0.3


@pytest.mark.parametrize(
    "in_order",
    [
        [],
        [(3, "alone")],
        [
            (2**63 - 1, "a"),
            (5, "b"),
            (5, "b"),
            (5, "c"),
            (-9, "d"),
            (None, "e"),
            (None, "f"),
        ],
    ],
)
def test_next_text_wraps_around_to_first_document(spark, in_order):
    actual = with_next_text(
        spark.createDataFrame(in_order[::-1], DOCS_SCHEMA)
    ).collect()
    next_rows = [*in_order[1:], *in_order[:1]]
    assert Counter(map(tuple, actual)) == Counter(
        (*a, b[1]) for a, b in zip(in_order, next_rows)
    )


def test_skewed_ids_are_distributed_across_partitions(spark, no_broadcasts, request):
    in_order = [(n, f"unique {n}") for n in range(1_000, 0, -1)]
    in_order += [
        (0, "a first"),
        *[(0, "repeated")] * 4_000,
        (0, "the last"),
        (-1, "between"),
    ]
    in_order += [(None, f"nameless {n:04d}") for n in range(4_000)]
    spark.conf.set(conf_key := "spark.sql.adaptive.coalescePartitions.enabled", "false")
    request.addfinalizer(lambda: spark.conf.unset(conf_key))

    next_text_df = with_next_text(spark.createDataFrame(in_order[::-1], DOCS_SCHEMA))
    actual = next_text_df.selectExpr("*", "spark_partition_id() AS task").collect()
    expected = ((*a, b[1]) for a, b in zip(in_order, [*in_order[1:], *in_order[:1]]))
    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert max(Counter(row.task for row in actual).values()) < 2_000
