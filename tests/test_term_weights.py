import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import run_sql
from visitlore.operators.encoders import DEFAULT_ENCODER
from visitlore.operators.term_weights import TermWeightedEncoder
from visitlore.plans import evaluation_sql, search_sql, training
from visitlore.sources.collection import EncoderMismatchError, VectorCollection


def words(text):
    return re.findall(r"[^\W_]+", text.lower())


def reference_embedding(text, weight_fn):
    vector = np.zeros(384)
    for word in words(text):
        digest = hashlib.md5(word.encode()).hexdigest()
        vector[int(digest[:8], 16) % 384] += (-1) ** int(digest[8], 16) * weight_fn(
            word
        )
    return vector / (np.linalg.norm(vector) or 1)


def test_term_weighted_reindex_matches_numpy_reference(spark, sample_dir, tmp_path):
    rows = training.term_weighted_reindex(spark, sample_dir, str(tmp_path)).collect()
    entries = {
        e["record_id"]: e for e in run_sql("FROM vector_entry", sample_dir).to_pylist()
    }
    doc_freqs = Counter(
        word for entry in entries.values() for word in set(words(entry["document"]))
    )
    weights = {word: math.log((len(entries) + 1) / n) for word, n in doc_freqs.items()}
    weight_fns = {
        "plain": lambda word: 1,
        "weighted": lambda word: weights.get(word, 0),
    }
    vectors = {
        name: {
            record_id: reference_embedding(entry["document"], weight_fn)
            for record_id, entry in entries.items()
        }
        for name, weight_fn in weight_fns.items()
    }

    encoder = TermWeightedEncoder.load(spark, f"{tmp_path}/term_weights")
    assert {row.word: row.weight for row in encoder.weights.collect()} == pytest.approx(
        weights
    )
    reindexed = (
        VectorCollection(spark, f"{tmp_path}/reindexed", encoder).current().toArrow()
    )
    assert len(reindexed) == len(entries)
    for entry in reindexed.to_pylist():
        original = entries[entry["record_id"]]
        assert (entry["document"], entry["metadata"]) == (
            original["document"],
            original["metadata"],
        )
        assert np.allclose(
            entry["embedding"], vectors["weighted"][entry["record_id"]], atol=1e-6
        )
    with pytest.raises(EncoderMismatchError):
        VectorCollection(spark, f"{tmp_path}/reindexed", DEFAULT_ENCODER).current()

    prompts = f"FROM ({search_sql.IDENTIFIERS_SQL}) NATURAL JOIN ({search_sql.VALIDATED_REQUESTS_SQL})"
    prompts = {
        row["prompt_id"]: row for row in run_sql(prompts, sample_dir).to_pylist()
    }
    graded_ids = run_sql(evaluation_sql.RETRIEVAL_GRADES_SQL, sample_dir)[
        "prompt_id"
    ].to_pylist()
    ground_truth = defaultdict(set)
    for pair in run_sql(
        f"FROM {evaluation_sql.GROUND_TRUTH_SQL}", sample_dir
    ).to_pylist():
        ground_truth[pair["prompt_id"]].add(pair["record_id"])

    assert sorted(row[:2] for row in rows) == sorted(
        (n, e) for n in prompts for e in weight_fns
    )
    for row in rows:
        request = prompts[row.prompt_id]
        vector = reference_embedding(request["prompt"], weight_fns[row.encoder])
        scores = {
            record_id: vectors[row.encoder][record_id] @ vector
            for record_id, entry in entries.items()
            if not request["names"] + request["mrns"]
            or (entry["metadata"] or {}).get("patient_name") in request["names"]
            or (entry["metadata"] or {}).get("patient_mrn") in request["mrns"]
        }
        top_scores = pytest.approx(
            sorted(scores.values(), reverse=True)[:10], abs=1.1e-6
        )
        assert (
            row.scores
            == top_scores
            == [scores[record_id] for record_id in row.source_ids]
        )
        true_positives = ground_truth[row.prompt_id] & set(row.source_ids)
        grade = "Partially Correct" if true_positives else "Incorrect"
        grade = (
            "Correct" if ground_truth[row.prompt_id] == set(row.source_ids) else grade
        )
        assert row[4:] == (
            (len(true_positives), grade)
            if row.prompt_id in graded_ids
            else (None, None)
        )
