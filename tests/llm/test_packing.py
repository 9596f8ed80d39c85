import math
import zlib
from collections import defaultdict
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    write_table_dir,
    create_docs_df,
    generate_prose,
    table,
)
from visitlore.llm import jobs, packing
from visitlore.llm.bin_completion import bin_count_lower_bound, pack_lengths
from visitlore.llm.bpe import Vocabulary


def brute_force_min_bins(lengths, capacity):
    """Return the optimal bin count by finding the minimum (bins, last bin load) of every subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        previous = (
            (best[subset ^ 1 << i], n) for i, n in enumerate(lengths) if subset >> i & 1
        )
        candidates = (
            (b, load + n) if load + n <= capacity else (b + 1, n)
            for (b, load), n in previous
        )
        best.append(min(candidates))
    return best[-1][0]


def get_contiguous_sequence_lengths(rows):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(5, 16) | st.integers(1, 31), min_size=1, max_size=11))
def test_search_is_optimal_and_lower_bound_holds(lengths):
    bins = pack_lengths(np.array(lengths), 31, max_steps=10**6)
    assert sorted(chain(*bins)) == sorted(lengths) and max(map(sum, bins)) <= 31
    assert len(bins) == brute_force_min_bins(lengths, 31)
    assert len(bins) >= bin_count_lower_bound(np.bincount(lengths, minlength=32))


def test_search_improves_on_best_fit_fallback():
    lengths = np.array([51, 27, 26, 23, 23] * 60)
    for steps, n_bins in ((0, 110), (10**5, 90)):
        bins = pack_lengths(lengths, 100, steps)
        assert len(bins) == n_bins and sorted(chain(*bins)) == sorted(lengths)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(6, 15), min_size=1, max_size=40), st.integers(0, 300))
def test_step_limited_search_packs_all_items(lengths, steps):
    bins = pack_lengths(np.array(lengths), 31, steps)
    assert sorted(chain(*bins)) == sorted(lengths) and max(map(sum, bins)) <= 31


@pytest.mark.parametrize(
    ("steps", "n_sequences", "gap"), [(0, 110, 20), (math.inf, 90, 0)]
)
def test_pool_reports_optimality_gap(spark, steps, n_sequences, gap):
    rows = [(n, 0, length) for n, length in enumerate([51, 27, 26, 23, 23] * 60)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    packed = packing.pack(pieces, 100, steps_per_piece=steps).collect()
    assert len(get_contiguous_sequence_lengths(packed)) == n_sequences
    assert {(row.pool, row.pool_gap) for row in packed} == {(0, gap)}


def test_packs_each_token_once_with_near_optimal_sequence_count(
    spark, sample_dir, tokenizer_dir, tmp_path
):
    texts = [row["text"] for row in table(sample_dir, "documents")]
    texts += [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (1022, 1023, 1024, 2047)),
        generate_prose(0, 50_000),
    ]
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, stop in enumerate(range(len(ids), 0, -1024)[::-1]):
            start = max(0, stop - 1024)
            expected.append(
                (doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop]))
            )

    rows = jobs.packed_pieces(
        spark, write_table_dir(create_docs_df(spark, texts), tmp_path)
    ).collect()
    assert sorted(row[:5] for row in rows) == expected
    sequence_lengths = get_contiguous_sequence_lengths(rows)
    assert (
        max(sequence_lengths) <= 1024
        and len(sequence_lengths) <= 1.005 * sum(sequence_lengths) / 1024
    )


def test_handles_small_pools_duplicate_rows_and_invalid_lengths(spark):
    rows = [(i, 0, 1 + i % 10, "old") for i in range(200)] + [
        (None, None, 5, "old")
    ] * 100
    rows += [(900, 0, length, "old") for length in (None, 0, 11)]
    pieces = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, offset string"
    )
    packed = packing.pack(pieces, capacity=10, pool_size=40).collect()
    assert [row.sequence_id for row in packed if row.doc_id == 900] == [None] * 3
    sequence_lengths = get_contiguous_sequence_lengths(
        [row for row in packed if row.doc_id != 900]
    )
    assert max(sequence_lengths) <= 10 and sum(sequence_lengths) == 1_600


def test_build_sequences_concatenates_pieces_in_order(spark, tokenizer_dir):
    vocabulary = Vocabulary.from_json(f"{tokenizer_dir}/byte_bpe_50k.json")
    docs = spark.createDataFrame([(None, " a a a"), (1, " a"), (1, " a")], DOCS_SCHEMA)
    [row] = packing.build_sequences(
        packing.pack(packing.tokenize_into_pieces(docs, vocabulary, 2, 8), 8)
    ).collect()
    assert row.lengths == [4, 2, 2]
    assert np.frombuffer(row.ids, "<u4").tolist() == [257, 257, 257, 2, 257, 2, 257, 2]


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_table_dir(spark.createDataFrame([], DOCS_SCHEMA), tmp_path)
    assert jobs.packed_pieces(spark, data_dir).isEmpty()
