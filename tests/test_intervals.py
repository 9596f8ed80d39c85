import numpy as np
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, collect_sorted_rows, write_data
from visitlore.operators import grading, intervals
from visitlore.plans import evaluation, evaluation_sql
from visitlore.sources.tables import read_table


def test_confidence_intervals_match_prompt_level_bootstrap(spark, large_dir):
    intervals_df = evaluation.score_confidence_intervals(spark, large_dir)
    columns = "dimension", "system_name", "n_graded", "score_ratio"
    expected_sql = (
        f"SELECT {', '.join(columns)} FROM ({evaluation_sql.SYSTEM_SCORES_SQL})"
    )
    assert_matches_sql(intervals_df.select(*columns), expected_sql, large_dir)

    graded_df = grading.explode_by_system(read_table(spark, large_dir, "model_reply"))
    system_groups = graded_df.toPandas().groupby(list(grading.SYSTEM))
    rng = np.random.default_rng(0)
    for row in intervals_df.collect():
        weights_by_prompt = system_groups.get_group(row[:2]).groupby("prompt_id")[
            "weight"
        ]
        weight_sums = weights_by_prompt.sum().to_numpy()
        reply_counts = weights_by_prompt.count().to_numpy()
        sample_indices = rng.integers(len(weight_sums), size=(10_000, len(weight_sums)))
        ratios = weight_sums[sample_indices].sum(axis=1) / reply_counts[
            sample_indices
        ].sum(axis=1)
        bounds = np.quantile(ratios, [0.01, 0.04, 0.96, 0.99])
        assert row.n_prompts == len(weight_sums)
        assert (
            bounds[0] <= row.ratio_low <= bounds[1]
            and bounds[2] <= row.ratio_high <= bounds[3]
        )

    def run_bootstrap(seed, df):
        return collect_sorted_rows(
            intervals.bootstrap_score_intervals(df, grading.SYSTEM, seed)
        )

    assert (
        run_bootstrap(1, graded_df)
        == run_bootstrap(1, graded_df.repartition(5).sort(F.rand(0)))
        != run_bootstrap(2, graded_df)
    )


def test_identical_prompt_scores_give_zero_width_interval(spark, tmp_path):
    grades = ["Correct", "Incorrect", "Incorrect"]
    attempts = [
        ("even", prompt_id, grade) for prompt_id in (1, 2, 2) for grade in grades
    ]
    attempts += [("lone", 1, " partially correct"), ("none", 1, None)]
    replies = [
        dict(zip(["model_name", "prompt_id", "grade"], attempt)) for attempt in attempts
    ]
    intervals_df = evaluation.score_confidence_intervals(
        spark, write_data(tmp_path, model_reply=replies)
    )
    assert collect_sorted_rows(intervals_df) == [
        ("model", "even", 2, 9, 1 / 3, 1 / 3, 1 / 3),
        ("model", "lone", 1, 1, 0.5, 0.5, 0.5),
    ]
