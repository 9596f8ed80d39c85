"""Question-answering tests on a small clinic dataset of synthetic patients, questions and replies."""

import io
import json
import urllib.request

import pytest

from tests.support import (
    make_entry,
    create_df,
    make_request,
    collect_sorted_rows,
    run_sql,
    token,
    vector,
    write_data,
)
from visitlore.operators import balance, keywords, retrieval
from visitlore.plans import indexing_sql, search, search_sql

NAME = f"{token('first')} {token('last')}"
MRN = token("mrn")
OTHER_MRN = token("other")

ENTRIES = [
    make_entry(
        "10", vector(0.5), patient_name=NAME, patient_mrn=MRN, study_name="Sleep Trial"
    ),
    make_entry(
        "9",
        vector(0.5),
        patient_name=NAME,
        study_name=" SLEEP-trial",
        visit_template="Day 1",
    ),
    make_entry("8", vector(0.25), patient_mrn=OTHER_MRN, visit_template="Day 12"),
    make_entry("7", vector(1.0)),
    make_entry(
        "6", None, patient_mrn=MRN, study_name="Sleep Trial II", visit_template="..."
    ),
]
REQUESTS = [
    make_request(1, f"visits of {NAME} or {MRN}, {MRN}", vector(1.0)),
    make_request(2, f"chart {OTHER_MRN}", vector(1.0)),
    make_request(3, f"chart {token('unknown')}", vector(1.0)),
    make_request(4, "", vector(0.5)),
    make_request(5, "day 12 of the sleep trial ii", [1.0]),
    make_request(6, "", vector(1.0), body='{"prompt": 42}'),
    make_request(7, "Sleep trial: day 1?", vector(1.0)),
]


@pytest.fixture(scope="module")
def clinic_dir(tmp_path_factory):
    calls = [(1, 1, 200), (2, 1, None), (3, 2, 200), (4, 4, 200), (5, 99, 200)]
    replies = [
        {
            "reply_id": reply_id,
            "prompt_id": prompt_id,
            "model_name": "m",
            "http_status": status,
        }
        for reply_id, prompt_id, status in calls
    ]
    data_dir = tmp_path_factory.mktemp("clinic")
    return write_data(
        data_dir, vector_entry=ENTRIES, query_request=REQUESTS, model_reply=replies
    )


@pytest.fixture
def requests(spark):
    return create_df(spark, "query_request", REQUESTS)


@pytest.fixture
def entries(spark):
    return create_df(spark, "vector_entry", ENTRIES)


def test_patient_matches_flag_which_identifier_matched(
    requests, entries, no_broadcasts
):
    assert collect_sorted_rows(
        retrieval.patient_matches(retrieval.valid_prompts(requests), entries)
    ) == [
        (1, "10", True, True),
        (1, "6", False, True),
        (1, "9", True, False),
        (2, "8", False, True),
    ]


def test_keywords_match_whole_words_ignoring_case_and_punctuation(requests, entries):
    matches = keywords.keyword_matches(retrieval.with_prompt(requests), entries)
    assert collect_sorted_rows(matches, "prompt_id", "field_value") == [
        (5, " SLEEP-trial"),
        (5, "Day 12"),
        (5, "Sleep Trial"),
        (5, "Sleep Trial II"),
        (7, " SLEEP-trial"),
        (7, "Day 1"),
        (7, "Sleep Trial"),
    ]


def test_keywords_filter_search_results(requests, entries, no_broadcasts):
    hits = retrieval.keyword_filtered_search(retrieval.valid_prompts(requests), entries)
    assert collect_sorted_rows(hits, "prompt_id", "record_id") == [
        (1, "10"),
        (1, "9"),
        (4, "7"),
        (7, "9"),
    ]


@pytest.mark.parametrize("tiled", [False, True])
def test_snapshot_search_matches_brute_force(spark, tiny_dir, request, tiled):
    if tiled:
        request.getfixturevalue("no_broadcasts")
    records = run_sql(indexing_sql.BACKFILLED_ENTRIES_SQL, tiny_dir).to_pandas()
    prompts_sql = f"""FROM ({search_sql.IDENTIFIERS_SQL}) JOIN ({indexing_sql.TEXT_VECTORS_SQL})
        ON side = 'prompt' AND text_id = prompt_id::VARCHAR"""
    hits = collect_sorted_rows(search.snapshot_question_search(spark, tiny_dir))
    for prompt in run_sql(prompts_sql, tiny_dir).to_pylist():
        patient_mask = records.patient_name.isin(prompt["names"])
        patient_mask |= records.patient_mrn.isin(prompt["mrns"])
        candidates = (
            records[patient_mask] if prompt["names"] + prompt["mrns"] else records
        )
        scores = {
            int(r.record_id): r.embedding @ prompt["embedding"]
            for r in candidates.itertuples()
        }
        prompt_hits = [hit for hit in hits if hit[0] == prompt["prompt_id"]]
        expected_scores = pytest.approx(
            sorted(scores.values(), reverse=True)[:10], abs=1e-6
        )
        assert [score for *_, score in prompt_hits] == expected_scores
        assert [
            scores[appointment_id] for _, _, appointment_id, _ in prompt_hits
        ] == expected_scores


# A synthetic streamed model response containing blank and malformed lines.
STREAMED_BODY = '{"response":"Two vis"}\r\n \n{oops\n{"done":true}\n{"response":7}\n{"response":"its."}'


def test_retrieval_scales_linearly_with_prompt_identifiers_and_keywords(
    spark, monkeypatch
):
    ids = range(2_000)
    fields = {
        "patient_name": [f"{token(f'first {n}')} {token(f'last {n}')}" for n in ids],
        "patient_mrn": [token(f"mrn {n}") for n in ids],
        "study_name": [f"Study {n}" for n in ids],
        "visit_template": [f"Day {n}" for n in ids],
    }
    records = [
        make_entry(f"{n:04}", vector(1.0), **{f: fields[f][n] for f in fields})
        for n in ids
    ]
    terms = [*fields["patient_name"], *fields["patient_mrn"]]
    terms += [*fields["study_name"][::2], *fields["visit_template"][::3]]
    requests = create_df(
        spark, "query_request", [make_request(1, ", ".join(terms), vector(1.0))]
    )
    prompts = retrieval.valid_prompts(requests)
    records = create_df(spark, "vector_entry", records)
    materialized_sizes = []

    def materialize_spy(df, label):
        materialized_sizes.append(df.toArrow().nbytes)
        return balance.materialize(df, label)

    monkeypatch.setattr(retrieval, "materialize", materialize_spy)
    assert (
        retrieval.patient_matches(prompts, records).where("by_name AND by_mrn").count()
        == 2_000
    )
    assert collect_sorted_rows(retrieval.candidate_counts(prompts, records)) == [
        (1, 2_000)
    ]
    hits = retrieval.keyword_filtered_search(prompts, records)
    assert collect_sorted_rows(hits, "int(record_id)") == [
        (n,) for n in range(0, 60, 6)
    ]
    assert len(materialized_sizes) == 3 and max(materialized_sizes) < 2 * len(
        ", ".join(terms)
    )
