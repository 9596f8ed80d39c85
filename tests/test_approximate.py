import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.support import (
    make_entry,
    create_df,
    get_query_plan,
    make_request,
    collect_sorted_rows,
    run_sql,
    vector,
)
from visitlore.operators import approximate
from visitlore.operators.approximate import ApproximateIndex, ProbeConfig
from visitlore.operators.blocks import Selection
from visitlore.operators.entries import from_export
from visitlore.operators.retrieval import SERVICE_SELECTION
from visitlore.operators.similarity import nearest
from visitlore.plans import evaluation, search, search_sql
from visitlore.sources.collection import VectorCollection
from visitlore.sources.stored import StoredTable

TOP_TEN_SQL = f"SELECT * FROM ({search_sql.TOP_INNER_PRODUCTS_SQL}) WHERE score >= 0.4"

parametrize_index_layouts = pytest.mark.parametrize(
    "shape", [{}, {"max_cells": 6, "part_size": 8}], ids=["cells", "parts"]
)


def scores(table):
    scores_by_pair = {
        (hit["prompt_id"], hit["record_id"]): hit["score"] for hit in table.to_pylist()
    }
    assert len(scores_by_pair) == len(table)
    return scores_by_pair


@pytest.mark.parametrize(
    ("job", "exact_sql"),
    [
        (search.ann_topk, TOP_TEN_SQL),
        (search.stream_ann_index, TOP_TEN_SQL),
        (search.ann_threshold_search, search_sql.THRESHOLD_HITS_SQL),
    ],
    ids=["top", "streamed", "threshold"],
)
def test_ann_search_reaches_90_percent_recall_with_exact_scores(
    spark, sample_dir, job, exact_sql
):
    actual = scores(job(spark, sample_dir).toArrow())
    exact = scores(run_sql(exact_sql, sample_dir))
    common_pairs = actual.keys() & exact.keys()
    assert len(common_pairs) >= 0.9 * len(exact) >= 0.9 * len(actual)
    assert all(actual[pair] == pytest.approx(exact[pair]) for pair in common_pairs)
    assert len({prompt_id for prompt_id, _ in actual}) >= 0.9 * len(
        {prompt_id for prompt_id, _ in exact}
    )
    if exact_sql == TOP_TEN_SQL:
        assert min(actual.values()) >= 0.4
    else:
        assert actual.keys() <= exact.keys() and min(actual.values()) >= 0.5


@pytest.fixture
def near():
    """Return a function that samples a unit vector near one of 60 random topic centroids."""
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((60, 384))

    def sample_vector(topic, noise=1.0):
        noisy = centroids[topic] + noise * rng.standard_normal(384)
        return (noisy / np.linalg.norm(noisy)).tolist()

    return sample_vector


@parametrize_index_layouts
def test_incremental_adds_maintain_recall_under_data_drift(
    spark, tmp_path, near, shape
):
    rows = [
        make_entry(f"{topic}-{n}", near(topic)) for topic in range(60) for n in range(8)
    ]
    edge_cases = [
        make_entry("zero", vector()),
        make_entry("short", [1.0]),
        make_entry("none", None),
    ]
    prompts = create_df(
        spark, "query_request", [make_request(n, "", near(n % 60)) for n in range(600)]
    )
    selection = Selection(5, 0.4)

    index = ApproximateIndex(spark, str(tmp_path), **shape)
    assert index.search(prompts, selection).isEmpty()
    batches = {
        "a": edge_cases[1:],
        "b": rows[:16],
        "c": rows[16:300] + edge_cases,
        "d": rows[300:],
    }
    for tag in "abcdd":
        index.add(create_df(spark, "vector_entry", batches[tag]), tag)
    assert index.entries.current().count() == len(rows) + 1

    exact = scores(
        nearest(prompts, create_df(spark, "vector_entry", rows), selection).toArrow()
    )
    actual = scores(index.search(prompts, selection).toArrow())
    for batch in batches["c"], batches["d"]:
        ids = {row["record_id"] for row in batch}
        expected_pairs = {pair for pair in exact if pair[1] in ids}
        assert len(expected_pairs & actual.keys()) >= 0.9 * len(expected_pairs)

    low_probe_index = ApproximateIndex(
        spark, str(tmp_path), probing=ProbeConfig(2, threshold_reach=0), **shape
    )
    assert (
        low_probe_index.search(prompts, Selection(threshold=0.4), ranked=False).count()
        > 0
    )
    assert low_probe_index.compared.value < 0.1 * 600 * len(rows)
    assert index.compared.value < 0.15 * 600 * len(rows)


@parametrize_index_layouts
def test_radius_pruning_skips_distant_cells_without_losing_hits(
    spark, tmp_path, near, shape
):
    rows = [
        make_entry(f"{topic}-{n}", near(topic, 0.2))
        for topic in range(12)
        for n in range(40)
    ]
    rows.append(make_entry("long", [5 * value for value in near(20)]))
    prompts = create_df(
        spark, "query_request", [make_request(n, "", near(n % 30)) for n in range(90)]
    )
    entries = create_df(spark, "vector_entry", rows)
    selection = Selection(threshold=0.68)
    index = ApproximateIndex(
        spark, str(tmp_path), probing=ProbeConfig(exact=True), **shape
    )
    index.build(entries)
    exact = collect_sorted_rows(nearest(prompts, entries, selection))
    assert collect_sorted_rows(index.search(prompts, selection)) == exact != []
    assert 0 < index.compared.value < 0.2 * 90 * len(rows)


def test_each_index_reaches_90_percent_recall_with_few_comparisons(spark, large_dir):
    cells, postings, codes = sorted(
        evaluation.index_recall_audit(spark, large_dir).collect()
    )
    assert cells.recall >= 0.9 and cells.pair_share < 0.05
    assert codes.recall >= 0.9 and codes.pair_share < 0.1
    assert postings.recall == 1 and postings.pair_share < 0.25


def build_id_ordered_reader(export_df, folder):
    table = StoredTable(export_df.sparkSession, f"{folder}/by_id", rows_per_page=64)
    table.replace(export_df.sort("record_id"))
    return table.read


def build_collection_reader(export_df, folder):
    collection = VectorCollection(export_df.sparkSession, folder)
    collection.replace(from_export(export_df))
    return collection.searchable


def test_finds_rare_hits_without_comparing_all_pairs(
    spark, tmp_path, near, monkeypatch
):
    rows = [
        make_entry(f"{topic}-{n}", near(topic))
        for topic in range(50)
        for n in range(20)
    ]
    requests = [
        make_request(n, "", near(n if n < 3 else 50 + n % 10)) for n in range(1_500)
    ]
    prompts = create_df(spark, "query_request", requests)
    entries = create_df(spark, "vector_entry", rows)
    selection = Selection(threshold=0.45)
    comparison_counts = []
    index = ApproximateIndex(spark, str(tmp_path))
    index.build(entries)

    def nearest_spy(probes, indexed_df, *args, **kwargs):
        assert (
            "PushedFilters: [" in (plan := get_query_plan(indexed_df))
            and "In(cell, " in plan
        )
        comparison_counts.append(
            probes.selectExpr("explode(scopes) AS scope")
            .join(indexed_df, "scope")
            .count()
        )
        return nearest(probes, indexed_df, *args, **kwargs)

    monkeypatch.setattr(approximate, "nearest", nearest_spy)
    actual = scores(index.search(prompts, selection).toArrow())
    exact = scores(nearest(prompts, entries, selection).toArrow())
    assert actual.keys() <= exact.keys() and len(actual) >= 0.9 * len(exact) > 0
    assert sum(comparison_counts) < 0.15 * len(requests) * len(rows)


def test_index_handles_all_identical_vectors(spark, tmp_path):
    index = ApproximateIndex(spark, str(tmp_path))
    index.build(
        create_df(
            spark, "vector_entry", [make_entry(str(n), vector(1.0)) for n in range(40)]
        )
    )
    prompts = create_df(spark, "query_request", [make_request(1, "", vector(0.5))])
    assert collect_sorted_rows(index.search(prompts, Selection(2, 0.4))) == [
        (1, "0", 1, 0.5),
        (1, "1", 2, 0.5),
    ]
    assert index.search(prompts, Selection(2, 0.6)).isEmpty()


def test_ann_filtered_search_is_exact_for_patient_queries(spark, sample_dir):
    actual = search.ann_filtered_search(spark, sample_dir).toArrow()
    exact = run_sql(search_sql.FILTERED_HITS_SQL, sample_dir)
    patient_prompts = run_sql(
        f"FROM ({search_sql.IDENTIFIERS_SQL}) WHERE len(names || mrns) > 0", sample_dir
    )
    has_identifier = pc.field("prompt_id").isin(patient_prompts["prompt_id"])
    assert actual.column_names == exact.column_names
    assert scores(actual.filter(has_identifier)) == pytest.approx(
        scores(exact.filter(has_identifier))
    )
    actual_pairs, expected_pairs = (
        scores(hits.filter(~has_identifier)).keys() for hits in (actual, exact)
    )
    assert len(actual_pairs & expected_pairs) >= 0.9 * len(expected_pairs) > 0
