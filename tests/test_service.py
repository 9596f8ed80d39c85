"""Compare jobs that chain the stored summary, collection and index with brute-force results."""

import datetime
from collections import defaultdict

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    make_request,
    collect_sorted_rows,
    run_sql,
)
from visitlore.operators import history
from visitlore.operators.encoders import DEFAULT_ENCODER
from visitlore.plans import (
    indexing_sql,
    messages_sql,
    search,
    search_sql,
    summaries_sql,
    training,
    training_sql,
)
from visitlore.sources.stored import StoredTable

EMBEDDED_PROMPTS = f"""
SELECT prompt_id, received_at, names, mrns, embedded.embedding
FROM ({search_sql.IDENTIFIERS_SQL}) JOIN query_request USING (prompt_id)
JOIN ({indexing_sql.TEXT_VECTORS_SQL}) AS embedded
    ON side = 'prompt' AND text_id = prompt_id::VARCHAR"""


def query_with_vectors(sql, data_dir):
    table = run_sql(sql, data_dir)
    vectors = DEFAULT_ENCODER.encode(table["document"].combine_chunks())
    return [row | {"vector": vector} for row, vector in zip(table.to_pylist(), vectors)]


def candidate_scores(prompt, entries):
    return {
        row["record_id"]: row["vector"] @ prompt["embedding"]
        for row in entries
        if not prompt["names"] + prompt["mrns"]
        or row["patient_name"] in prompt["names"]
        or row["patient_mrn"] in prompt["mrns"]
    }


@pytest.mark.parametrize("tiled", [False, True])
def test_history_replay_searches_point_in_time_snapshot(
    spark, sample_dir, request, tiled
):
    if tiled:
        request.getfixturevalue("no_broadcasts")
    upserts = f"""SELECT seq, logged_at, record_id, document, patient_name, patient_mrn
        FROM {messages_sql.SUMMARY_EVENTS_SQL} WHERE record_id IS NOT NULL ORDER BY seq"""
    upserts, hits_by_prompt = query_with_vectors(upserts, sample_dir), defaultdict(list)
    latest_seq_by_id = {upsert["record_id"]: upsert["seq"] for upsert in upserts}
    for hit in sorted(search.service_history_replay(spark, sample_dir).collect()):
        hits_by_prompt[hit.prompt_id].append(hit)
    for prompt in run_sql(EMBEDDED_PROMPTS, sample_dir).to_pylist():
        snapshot = {
            row["record_id"]: row
            for row in upserts
            if row["logged_at"] <= prompt["received_at"]
        }
        scores, prompt_hits = candidate_scores(
            prompt, snapshot.values()
        ), hits_by_prompt.pop(prompt["prompt_id"], [])
        top_scores = pytest.approx(sorted(scores.values(), reverse=True)[:10], abs=1e-6)
        assert (
            [hit.score for hit in prompt_hits]
            == top_scores
            == [scores[hit.record_id] for hit in prompt_hits]
        )
        for rank, hit in enumerate(prompt_hits, start=1):
            assert (hit.rank, hit.seq) == (rank, snapshot.pop(hit.record_id)["seq"])
            assert hit.superseded == (hit.seq < latest_seq_by_id[hit.record_id])
    assert not hits_by_prompt


def test_stored_summary_export_uses_current_rows(spark, tiny_dir, tmp_path):
    def use_current_appointments(sql):
        return sql.replace(
            summaries_sql.APPOINTMENTS_SQL, summaries_sql.CURRENT_APPOINTMENTS_SQL
        )

    exported_df = training.stored_summary_export(
        spark, tiny_dir, str(tmp_path), negatives=3
    )
    expected_sql = f"""
        SELECT appointment_id, document, state AS index_state, base_query, passage,
               if(passage = '', 0, count(variant))::INT AS n_positive
        FROM ({training_sql.PASSAGES_SQL}) JOIN ({training_sql.INTENTS_SQL}) USING (appointment_id)
        JOIN ({training_sql.PARAPHRASES_SQL}) USING (base_query)
        JOIN {indexing_sql.summary_documents_sql(summaries_sql.APPOINTMENTS_SQL)} USING (appointment_id)
        JOIN ({indexing_sql.ENTRY_DRIFT_SQL}) USING (record_id)
        GROUP BY appointment_id, document, state, base_query, passage"""
    assert_matches_sql(
        exported_df.drop("negative_ids"),
        use_current_appointments(expected_sql),
        tiny_dir,
    )
    audit_df = StoredTable(spark, str(tmp_path / "drift_audit")).read()
    assert_matches_sql(
        audit_df, use_current_appointments(indexing_sql.ENTRY_DRIFT_SQL), tiny_dir
    )

    rows = exported_df.collect()
    candidate_ids = {row.appointment_id for row in rows if row.passage}
    for row in rows:
        assert row.negative_ids == sorted(
            candidate_ids & {*row.negative_ids} - {row.appointment_id}
        )
    negatives_df = (
        StoredTable(spark, str(tmp_path / "training_pairs")).read().filter("label = 0")
    )
    sampled_pairs = sorted(
        (row.appointment_id, negative_id)
        for row in rows
        for negative_id in row.negative_ids
    )
    assert collect_sorted_rows(
        negatives_df, "appointment_id", "passage_id"
    ) == sampled_pairs and len(sampled_pairs) > 2.9 * len(rows)
