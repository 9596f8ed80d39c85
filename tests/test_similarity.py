"""Test the similarity join against brute force on synthetic vectors with ties and edge cases."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from visitlore.functions.vectors import extract_valid_vectors
from visitlore.operators.blocks import L2, Block, Selection, search_block
from visitlore.operators.similarity import nearest
from visitlore.plans.inputs import read_entries, read_requests

EMBEDDING_DIM = 6
SELECTIONS = [
    Selection(3),
    Selection(3, 0.5),
    Selection(threshold=2.0),
    Selection(2, metric=L2),
    Selection(threshold=-3.0, metric=L2),
]


def side(rng, id_column, ids, scopes_per_row, scale=1.0):
    """Rows of which a third are copies of one vector, and about half share one scope."""
    vectors = (rng.standard_normal((len(ids), EMBEDDING_DIM)) * scale).astype(
        np.float32
    )
    vectors[rng.random(len(ids)) < 1 / 3] = vectors[0]
    edge_cases = [
        [0.0] * EMBEDDING_DIM,
        None,
        [],
        [1.0],
        [math.nan] * EMBEDDING_DIM,
        [None] * EMBEDDING_DIM,
        [math.inf] * EMBEDDING_DIM,
    ]
    samples = (rng.integers(-30, 30, rng.integers(scopes_per_row + 1)) for _ in ids)
    scopes = [sorted({max(0, int(n)) for n in sample}) for sample in samples]
    embeddings = pa.array(
        [*edge_cases, *vectors[len(edge_cases) :].tolist()], pa.list_(pa.float32())
    )
    return pa.table(
        {id_column: ids, "embedding": embeddings, "scopes": [[0], *scopes[1:]]}
    )


def make_join_inputs(seed, scopes_per_entry=3, scale=1.0):
    rng = np.random.default_rng(seed)
    return (
        side(rng, "prompt_id", list(range(30)), 3, scale),
        side(rng, "record_id", [str(n) for n in range(200)], scopes_per_entry, scale),
    )


def brute_force_search(prompts, entries, selection):
    def iter_valid_rows(table):
        for row in table.to_pylist():
            vector = np.array(row["embedding"] or [], dtype=float)
            if len(vector) == EMBEDDING_DIM and np.isfinite(vector).all():
                yield row, vector, set(row.get("scopes", [0]))

    candidates = list(iter_valid_rows(entries))
    hits = []
    for prompt, a, prompt_scopes in iter_valid_rows(prompts):
        ranked = sorted(
            (
                math.fsum((a - b) ** 2 if selection.metric == L2 else -a * b),
                entry["record_id"],
            )
            for entry, b, entry_scopes in candidates
            if prompt_scopes & entry_scopes
        )
        hits += [
            (prompt["prompt_id"], record_id, rank, -cost)
            for rank, (cost, record_id) in enumerate(ranked[: selection.k], start=1)
            if selection.threshold is None or -cost >= selection.threshold
        ]
    return sorted(hits)


def assert_matches_brute_force(spark, prompts, entries, selection, **options):
    dfs = map(spark.createDataFrame, (prompts, entries))
    actual = sorted(
        map(tuple, nearest(*dfs, selection, width=EMBEDDING_DIM, **options).collect())
    )
    expected = brute_force_search(prompts, entries, selection)
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], rel=1e-12
    )


@pytest.mark.parametrize("selection", SELECTIONS, ids=str)
def test_broadcast_join_matches_brute_force(spark, selection):
    assert_matches_brute_force(spark, *make_join_inputs(0), selection)


@pytest.mark.parametrize("selection", SELECTIONS, ids=str)
def test_tiled_join_matches_brute_force(spark, no_broadcasts, selection):
    assert_matches_brute_force(
        spark, *make_join_inputs(1), selection, tile_side=(16, 16)
    )


def test_pruning_entries_with_many_scopes_loses_no_hits(spark, no_broadcasts):
    assert_matches_brute_force(
        spark, *make_join_inputs(2, scopes_per_entry=25), Selection(3)
    )


def test_unscoped_search_considers_all_entries(spark, no_broadcasts):
    prompts, entries = (table.drop("scopes") for table in make_join_inputs(3))
    assert_matches_brute_force(
        spark, prompts, entries, Selection(500), tile_side=(20, 20)
    )


@pytest.mark.parametrize("tiled", [False, True])
def test_empty_or_invalid_input_returns_no_hits(spark, request, tiled):
    if tiled:
        request.getfixturevalue("no_broadcasts")
    prompts, entries = make_join_inputs(4)
    for pair in (
        (prompts[:0], entries),
        (prompts, entries[:0]),
        (prompts, entries[1:7]),
    ):
        assert_matches_brute_force(spark, *pair, Selection(3))


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from([1e-25, 1e-3, 1, 1e25]),
    st.sampled_from(SELECTIONS),
)
def test_float32_candidate_selection_loses_no_hits_at_any_scale(seed, scale, selection):
    def get_vectors(table):
        return extract_valid_vectors(table["embedding"], EMBEDDING_DIM)

    prompts, entries = make_join_inputs(seed, scale=scale)
    blocks = [entries[:150], entries[150:151], entries[151:]] if seed % 2 else [entries]
    batches = search_block(
        Block(prompts, "prompt_id", get_vectors), blocks, get_vectors, selection
    )
    actual = [
        (hit["prompt_id"], hit["record_id"])
        for batch in batches
        for hit in batch.to_pylist()
    ]
    assert sorted(actual) == [
        hit[:2] for hit in brute_force_search(prompts, entries, selection)
    ]


@pytest.mark.parametrize("arguments", [{}, {"k": 0}, {"k": 1, "metric": "cosine"}])
def test_selection_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Selection(**arguments)


def test_unbounded_hits_are_not_broadcast(spark, tiny_dir, capsys):
    prompts = read_requests(spark, tiny_dir)
    entries = read_entries(spark, tiny_dir)
    nearest(
        prompts, entries, Selection(threshold=0), columns=["metadata"], ranked=False
    ).explain()
    streamed, broadcast = capsys.readouterr().out.split("BroadcastExchange")
    assert "MapInArrow" in streamed and "MapInArrow" not in broadcast
