"""Test shuffles, memory use and layout of an index with split cells, using synthetic vectors."""

import re
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import measure_peak_memory, get_query_plan, collect_sorted_rows
from visitlore.functions.vectors import from_matrix, pack, normalize_rows, unpack
from visitlore.operators import approximate, cells
from visitlore.operators.approximate import ApproximateIndex
from visitlore.operators.blocks import Selection
from visitlore.sources.workspace import materialize

EMBEDDING_DIM = 16


def random_rows(spark, id_column, ids):
    vectors = np.random.default_rng(len(ids)).standard_normal(
        (len(ids), EMBEDDING_DIM), np.float32
    )
    data = {id_column: ids, "embedding": from_matrix(normalize_rows(vectors))}
    return spark.createDataFrame(pa.table(data))


@pytest.fixture
def entries(spark):
    return random_rows(spark, "record_id", np.arange(2_000).astype(str))


def test_candidate_cell_list_is_bounded_without_changing_results(
    spark, tmp_path, entries, monkeypatch
):
    prompts = random_rows(spark, "prompt_id", np.arange(40))
    max_scope_counts = []
    scale_expr = (
        "transform(embedding, x -> float(x * (prompt_id + 1) / 40)) AS embedding"
    )
    prompts = prompts.selectExpr("prompt_id", scale_expr)
    selection = Selection(threshold=0.4)
    index = ApproximateIndex(spark, str(tmp_path), EMBEDDING_DIM, part_size=8)
    index.build(entries)

    def spy_materialize(df, label):
        materialized_df = materialize(df, label)
        if label == "probed-cells":
            max_scope_counts.append(
                materialized_df.selectExpr("max(size(scopes))").first()[0]
            )
        return materialized_df

    monkeypatch.setattr(approximate, "materialize", spy_materialize)
    hits = collect_sorted_rows(index.search(prompts, selection))
    n_compared = index.compared.value
    assert 1 < max_scope_counts[0] <= 64

    monkeypatch.setattr(approximate, "_MOST_LISTED_SPLIT_CELLS", 4_096)
    assert collect_sorted_rows(index.search(prompts, selection)) == hits != []
    assert max_scope_counts[1] > 128 and index.compared.value == 2 * n_compared


def test_routing_full_prompt_batch_uses_bounded_memory():
    vectors = np.random.default_rng(0).standard_normal((10_000, 384), np.float32)
    batch = pa.record_batch(
        {
            "floor": np.zeros(len(vectors)),
            "probed": [[0]] * len(vectors),
            "embedding": from_matrix(vectors),
        }
    )
    prompts = Mock()
    index_cells = cells.Cells(None, vectors[:4_096], None, np.eye(384))
    approximate._with_candidate_cells(
        prompts, index_cells, np.ones(4_096), 8, True, np.inf, True
    )
    route = prompts.select().mapInArrow.call_args.args[0]
    assert measure_peak_memory(lambda: sum(map(len, route([batch])))) < 40e6


def test_cell_split_unpacks_vectors_once():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((30_000, 384), np.float32)
    table = pa.table(
        {"embedding": pack(vectors), "draw": rng.permutation(len(vectors))}
    )
    assert (
        measure_peak_memory(lambda: cells._train_part_centroids(table, 384, 512))
        < 1.6 * vectors.nbytes
    )


def test_index_build_shuffles_vectors_once(spark, tmp_path, entries, monkeypatch):
    plans = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        plans.append(get_query_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    ApproximateIndex(
        spark, str(tmp_path), EMBEDDING_DIM, max_cells=6, part_size=64
    ).build(entries)
    assert len(re.findall(r"\) Exchange\nInput .*embedding", "".join(plans))) == 1


def test_entries_are_assigned_to_nearest_part_within_cell(
    spark, tmp_path, entries, monkeypatch
):
    monkeypatch.setattr(cells, "_ROWS_PER_SHARD", 300)
    index = ApproximateIndex(
        spark, str(tmp_path), EMBEDDING_DIM, max_cells=6, part_size=64
    )
    index.build(entries.selectExpr("*", "1L AS seq", "record_id LIKE '%7' AS deleted"))
    layout = index._layout(index._state())
    assert set(cells.shard_counts(layout.cells)) == {1, 2}

    indexed_entries = index.entries.current().toArrow()
    parts = layout.parts.toArrow()
    vectors, centroids = (
        unpack(table["embedding"].combine_chunks(), EMBEDDING_DIM)
        for table in (indexed_entries, parts)
    )
    distances = np.linalg.norm(vectors[:, None] - centroids.astype(float), axis=2)
    distances[
        indexed_entries["cell"].to_numpy()[:, None] != parts["cell"].to_numpy()
    ] = np.inf
    assert (
        indexed_entries["part"].to_pylist()
        == parts["part"].take(distances.argmin(axis=1)).to_pylist()
    )
    assert (len(indexed_entries), index.entries.read().count()) == (1_800, 2_000)
