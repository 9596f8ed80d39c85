import hashlib
import random
import re

import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    write_table_dir,
    create_docs_df,
    generate_prose,
    table,
    with_conflicting_columns,
)
from visitlore.llm import crowds, doubling, jobs, repeats


def brute_force_spans(texts, width):
    seen = set()
    for content in ((text or "").encode() for text in texts):
        repeat_mask = bytearray(len(content))
        for offset in range(len(content) - width + 1):
            if (window := content[offset : offset + width]) in seen:
                repeat_mask[offset : offset + width] = b"x" * width
            seen.add(window)
        yield [match.span() for match in re.finditer(b"x+", repeat_mask)]


def test_repeat_removal_matches_brute_force(spark, sample_dir, tmp_path):
    texts = [row["text"] for row in table(sample_dir, "documents")]
    long_text = generate_prose(0, 20_000)
    texts += [
        *EDGE_CASE_TEXTS,
        "q" * 99,
        "q" * 100,
        "q" * 101,
        "ab" * 40_000,
        long_text,
        long_text[7:] + long_text,
    ]
    rows = jobs.repeated_passages(
        spark, write_table_dir(create_docs_df(spark, texts), tmp_path)
    ).collect()
    for row, text, spans in zip(
        sorted(rows), texts, brute_force_spans(texts, 100), strict=True
    ):
        deduplicated = bytearray(content := (text or "").encode())
        for start, stop in reversed(spans):
            del deduplicated[start:stop]
        counts = len(content), len(content) - len(deduplicated), len(spans)
        assert row[1:] == (*counts, hashlib.sha256(deduplicated).hexdigest())


def test_frequent_passage_is_not_sorted_in_a_single_task(spark, monkeypatch):
    group_sizes = []
    original_rerank = doubling._rerank

    def rerank_spy(pairs):
        group_sizes.extend(
            row[-1] for row in pairs.groupBy("left", "right", "salt").count().collect()
        )
        return original_rerank(pairs)

    monkeypatch.setattr(doubling, "_rerank", rerank_spy)
    passages = spark.range(1000).selectExpr(
        "id AS doc", "0L AS base", "binary('shared') AS bytes"
    )
    ranks = [row.rank for row in doubling.find_tied_passages(passages, 6).collect()]
    assert len(ranks) == 1000 and len(set(ranks)) == 1
    assert max(group_sizes) < 50


def test_salting_hot_keys_preserves_results(spark, monkeypatch, no_broadcasts):
    monkeypatch.setattr(crowds, "_SAMPLE_ONE_IN", 2)
    rng = random.Random(0)
    noise = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(600)]
    texts = [
        a + "a passage that a third of them share" * (i % 3 == 0) + b
        for i, (a, b) in enumerate(zip(noise[::2], noise[1::2]))
    ]
    rows = sorted(
        repeats.with_repeats(create_docs_df(spark, texts), min_bytes=19).collect()
    )
    assert [row.repeats for row in rows] == list(brute_force_spans(texts, 19))


@pytest.mark.parametrize("width", [2, 37, 131])
def test_prefix_doubling_finds_all_repeated_windows_without_anchors(spark, width):
    rng = random.Random(width)
    blocks = [rng.randbytes(width // 3 + 1) for _ in range(3)]
    contents = [b"".join(rng.choices(blocks, k=12)) for _ in range(8)]
    windows = [
        (c[offset : offset + width], doc, offset)
        for doc, c in enumerate(contents)
        for offset in range(len(c) - width + 1)
    ]
    first_seen = {window: (doc, offset) for window, doc, offset in reversed(windows)}
    rows = [
        (doc, 0, content) for doc, content in enumerate([*contents, b"", b"x", b"x"])
    ]
    passages = spark.createDataFrame(rows, "doc long, base long, bytes binary")
    repeated_df = repeats.find_repeated_windows(
        passages, width, anchor_bytes=()
    ).select("doc", "start")
    assert sorted(repeated_df.collect()) == [
        (d, offset) for w, d, offset in windows if first_seen[w] != (d, offset)
    ]


def test_passages_share_a_rank_only_if_bytes_and_length_match(spark):
    content = random.Random(0).randbytes(size := 1_100)
    mutated = [
        content[:i] + bytes([content[i] ^ 1]) + content[i + 1 :] for i in range(size)
    ]
    contents = [
        content,
        content,
        content[:120],
        *mutated,
        *(content[:n] for n in range(1, size)),
    ]
    rows = [(doc, 0, passage) for doc, passage in enumerate(contents)]
    passages = spark.createDataFrame(rows, "doc long, base long, bytes binary")
    tied = doubling.find_tied_passages(passages, size).collect()
    assert (
        sorted(contents[row.doc] for row in tied) == [content[:120]] * 2 + [content] * 2
    )
    assert (
        len({row.rank for row in tied})
        == len({(row.rank, row.depth) for row in tied})
        == 2
    )


def test_handles_edge_case_rows_and_preserves_utf8_boundaries(spark):
    shared = "twenty bytes of text"
    rows = [
        (1, f"é{shared}é"),
        (1, f"é{shared}é"),
        (2, f"<©{shared}è>"),
        (3, shared),
        (4, None),
    ]
    rows += [(5, ""), (5, "another text of id five"), (None, f"last: {shared}")]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "repeats", "found", "doc"
    )
    deduplicated_df = repeats.remove_repeats(docs, min_bytes=20)
    assert deduplicated_df.columns == docs.columns
    expected = [*rows[:2], (2, "<>"), *rows[4:7], (None, "last: ")]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert repeats.with_repeats(spark.createDataFrame([], DOCS_SCHEMA)).isEmpty()
