import math

import numpy as np
import pandas as pd
import pytest

from tests.support import create_df, collect_sorted_rows, run_sql
from visitlore.operators import grading
from visitlore.plans import evaluation, evaluation_sql


def create_scores_df(spark, cosines, labels):
    rows = [(float(x), float(y)) for x, y in zip(cosines, labels, strict=True)]
    return spark.createDataFrame(rows, "cosine double, label double")


def make_edge_case_scores():
    """Return cosine scores and labels for which fixed bins or a coarse sketch are inaccurate."""
    rng = np.random.default_rng(0)
    labels = (rng.random(3000) < 5 / 6).astype(float)
    base_scores = labels * 0.3 + rng.normal(0, 0.2, 3000)
    return {
        "a third are copies": (
            np.where(rng.random(3000) < 1 / 3, 0.25, base_scores),
            labels,
        ),
        "nearly all are copies": (
            np.where(rng.random(3000) < 0.998, 0.25, base_scores),
            labels,
        ),
        "in a narrow band": (0.999 + base_scores * 1e-9, labels),
        "graded labels": (base_scores, base_scores + rng.normal(0, 0.2, 3000)),
    }


def test_approx_spearman_is_close_to_exact_on_sample_data(spark, sample_dir):
    (exact,) = run_sql(evaluation_sql.CORRELATIONS_SQL, sample_dir).to_pylist()
    estimate = evaluation.approx_spearman(spark, sample_dir).first()
    assert estimate == (exact["n_scored"], pytest.approx(exact["spearman"], abs=0.005))


def test_grades_are_normalized_and_weighted(spark):
    attempts = [
        (1, "a", "Incorrect"),
        (1, "a", " CORRECT\t"),
        (1, "a", "Unsure"),
        (1, "b", "partially correct"),
        (2, "b", "Correct"),
        (2, None, "Correct"),
    ]
    rows = [
        {
            "reply_id": reply_id,
            "prompt_id": prompt_id,
            "model_name": "m",
            "setup": setup,
            "grade": grade,
        }
        for reply_id, (prompt_id, setup, grade) in enumerate(attempts)
    ]
    replies_df = create_df(spark, "model_reply", rows)
    assert collect_sorted_rows(grading.system_scores(replies_df)) == [
        ("model", "m", 3, 1, 1, 5, 3.5, 0.7),
        ("setup", "a", 1, 0, 1, 2, 1.0, 0.5),
        ("setup", "b", 1, 1, 0, 2, 1.5, 0.75),
    ]
    assert collect_sorted_rows(grading.paired_comparison(replies_df)) == [
        ("m", "a", "b", 1, 1.0, 0.5, 1, 0)
    ]
    assert collect_sorted_rows(
        grading.grade_counts(replies_df.where("reply_id > 0"), ["a"])
    ) == [
        ("Correct", 1, 2),
        ("Incorrect", 0, 0),
        ("Partially Correct", 0, 1),
    ]
