"""Score manually graded answers, and evaluate retrieval and answers against annotated questions.

An annotator labels a question with filter conditions: a patient, a study, a status. The entries
that match all of them are the question's ground-truth records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlore.functions.binding import with_column_evaluated_once
from visitlore.functions.text import strip
from visitlore.operators import claims, keywords, matching
from visitlore.operators.balance import join_with_skew_handling, join_multiplied
from visitlore.operators.claim_reading import CLAIM_FIELDS, MINUTE
from visitlore.sources.workspace import materialize

# (grade name, count column, score weight), ordered from best to worst.
GRADES = (
    ("Correct", "n_correct", 1.0),
    ("Partially Correct", "n_partial", 0.5),
    ("Incorrect", "n_incorrect", 0.0),
)
SETUPS = ("l2_top5", "ip_050", "filtered_040")
SYSTEM = ("dimension", "system_name")

_CONDITIONS = ("patient_id", "appointment_status", "study_name")

_SET_GRADE = """CASE WHEN n_both = n_true AND n_both = {found} THEN 'Correct'
                     WHEN n_both > 0 THEN 'Partially Correct'
                     ELSE 'Incorrect' END"""


def graded_replies(replies: DataFrame) -> DataFrame:
    """Normalize grade labels, drop replies without a known grade, and add a ``weight`` column."""
    names, _, weights = map(list, zip(*GRADES, strict=True))
    canonical_names = F.map_from_arrays(
        F.lit([name.lower() for name in names]), F.lit(names)
    )
    grade = F.try_element_at(canonical_names, F.lower(strip("grade")))
    graded = with_column_evaluated_once(replies, "grade", grade).filter(
        "grade IS NOT NULL"
    )
    weight = F.map_from_arrays(F.lit(names), F.lit(weights))[F.col("grade")]
    return graded.withColumn("weight", weight)


def scores(graded: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each group's ``grade`` counts, weighted score and mean score per graded row."""
    weighted_sum_sql = " + ".join(
        f"{weight}D * {column}" for _, column, weight in GRADES
    )
    return (
        graded.groupBy(*group_cols)
        .agg(
            *(
                F.expr(f"count_if(grade = '{name}') AS {column}")
                for name, column, _ in GRADES
            ),
            F.expr("count(*) AS n_graded"),
        )
        .withColumn("weighted_score", F.expr(weighted_sum_sql))
        .withColumn("score_ratio", F.expr("try_divide(weighted_score, n_graded)"))
    )


def explode_by_system(replies: DataFrame) -> DataFrame:
    """Unpivot each graded reply into one ``SYSTEM`` row for its model and one for its setup."""
    id_cols = ["prompt_id", "grade", "weight"]
    systems = graded_replies(replies).selectExpr(
        *id_cols, "model_name AS model", "setup"
    )
    return systems.unpivot(id_cols, ["model", "setup"], *SYSTEM).filter(
        "system_name IS NOT NULL"
    )


def system_scores(replies: DataFrame) -> DataFrame:
    """Compute ``scores`` for each language model and each retrieval setup."""
    return scores(explode_by_system(replies), *SYSTEM)


def grade_counts(replies: DataFrame, setups: Sequence[str] = SETUPS) -> DataFrame:
    """Count replies per grade, pivoted by setup, with unlisted setups under ``other_setups``."""
    label = F.when(F.col("setup").isin(list(setups)), F.col("setup")).otherwise(
        "other_setups"
    )
    counts = (
        graded_replies(replies)
        .select(F.col("grade").alias("category"), label.alias("setup"))
        .groupBy("category")
        .pivot("setup", [*setups, "other_setups"])
        .count()
    )
    categories = replies.sparkSession.tvf.explode(
        F.lit([name for name, _, _ in GRADES])
    )
    return categories.toDF("category").join(counts, "category", "left").fillna(0)


def paired_comparison(replies: DataFrame) -> DataFrame:
    """Compute scores and wins per model and pair of setups, on the prompts graded under both.

    To avoid a self-join of replies, each prompt's attempts are reduced to a scorecard with one
    weight per setup. Identical scorecards are counted, and only the few distinct ones are expanded
    into pairs of setups.
    """
    scorecards = (
        graded_replies(replies)
        .filter("setup IS NOT NULL")
        .groupBy("model_name", "prompt_id", "setup")
        .agg(F.expr("max_by(weight, reply_id) AS weight"))
        .groupBy("model_name", "prompt_id")
        .agg(F.expr("sort_array(collect_list(struct(setup, weight))) AS card"))
        .groupBy("model_name", "card")
        .agg(F.expr("count(*) AS prompts"))
    )
    return (
        scorecards.selectExpr("*", "posexplode(card) AS (place, b)")
        .selectExpr("*", "explode(slice(card, 1, place)) AS a")
        .groupBy(
            "model_name", F.expr("a.setup AS setup_a"), F.expr("b.setup AS setup_b")
        )
        .agg(
            F.expr("sum(prompts) AS n_prompts"),
            F.expr("sum(prompts * a.weight) AS score_a"),
            F.expr("sum(prompts * b.weight) AS score_b"),
            F.expr("sum(if(a.weight > b.weight, prompts, 0)) AS wins_a"),
            F.expr("sum(if(b.weight > a.weight, prompts, 0)) AS wins_b"),
        )
    )


def filter_annotated(requests: DataFrame) -> DataFrame:
    """Return the requests annotated with at least one condition."""
    fields = ("patient_id", "study_id", "appointment_status")
    return requests.filter(" OR ".join(f"wanted.{name} IS NOT NULL" for name in fields))


def annotated_questions(requests: DataFrame, studies: DataFrame) -> DataFrame:
    """Return the annotated requests with their record filter conditions in a ``wanted`` struct.

    A null field matches any value. ``wanted`` itself is null if the conditions are unsatisfiable
    because they reference a study that has no name.
    """
    annotated = filter_annotated(requests).selectExpr("prompt_id", "wanted.*")
    study_names = studies.selectExpr("id AS study_id", "name AS study_name")
    return join_with_skew_handling(
        annotated, "prompt_id", {"study_id": study_names}
    ).selectExpr(
        "prompt_id",
        f"""if(study_id IS NULL OR study_name IS NOT NULL,
               struct({", ".join(_CONDITIONS)}), NULL) AS wanted""",
    )


def with_true_counts(questions: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the ground-truth count ``n_true`` to questions, using entry counts per condition set."""
    counts = (
        _explode_condition_sets(entries.select("metadata")).groupBy("wanted").count()
    )
    return join_with_skew_handling(
        questions, "prompt_id", {"wanted": counts}
    ).selectExpr("prompt_id", "wanted", "coalesce(count, 0) AS n_true")


def grade_retrieval(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Grade each question's hits, which must include ``metadata``, against its ground truth.

    ``questions`` comes from ``with_true_counts``. Ground-truth records are never enumerated: a hit
    is relevant if its own metadata matches the conditions.
    """
    is_relevant = " AND ".join(
        f"(wanted.{name} IS NULL OR wanted.{name} = metadata.{name})"
        for name in _CONDITIONS
    )
    hit_counts = (
        join_multiplied(hits, questions.select("prompt_id", "wanted"), "prompt_id")
        .groupBy("prompt_id")
        .agg(
            F.expr("count(*) AS n_retrieved"),
            F.expr(f"count_if(wanted IS NOT NULL AND {is_relevant}) AS n_both"),
        )
    )
    return (
        questions.select("prompt_id", "n_true")
        .join(hit_counts, "prompt_id", "left")
        .fillna(0)
        .selectExpr(
            "*",
            _SET_GRADE.format(found="n_retrieved") + " AS grade",
            "try_divide(n_both, n_retrieved) AS hit_precision",
            "try_divide(n_both, n_true) AS hit_recall",
        )
    )


def graded_hit_lists(
    prompts: DataFrame, questions: DataFrame, hits: DataFrame
) -> DataFrame:
    """Collect each prompt's few hits into arrays, with ``n_both`` and ``grade`` if annotated."""
    ranked_hits = F.sort_array(
        F.collect_list(F.struct("rank", "record_id", "score"))
    ).alias("hits")
    return (
        prompts.select("prompt_id")
        .join(hits.groupBy("prompt_id").agg(ranked_hits), "prompt_id", "left")
        .join(grade_retrieval(questions, hits), "prompt_id", "left")
        .selectExpr(
            "prompt_id",
            "coalesce(hits.record_id, array()) AS source_ids",
            "coalesce(transform(hits.score, score -> round(score, 6)), array()) AS scores",
            "n_both",
            "grade",
        )
    )


def retrieval_scores(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Aggregate the grades from ``grade_retrieval`` into a single row of ``scores``."""
    return scores(grade_retrieval(questions, hits))


def attribute_faults(replies: DataFrame, retrievals: DataFrame) -> DataFrame:
    """Add retrieval error counts and the component at ``fault`` to ``graded_replies`` output.

    ``retrievals`` holds the output of ``grade_retrieval`` for each ``setup``.
    """
    join_key = F.struct("prompt_id", "setup").alias("search")
    errors = retrievals.select(
        join_key,
        F.expr("n_true - n_both AS n_missed"),
        F.expr("n_retrieved - n_both AS n_extra"),
    )
    lookups = {"search": materialize(errors, "retrieval-errors")}
    return join_with_skew_handling(
        replies.select("*", join_key), "reply_id", lookups, "inner"
    ).selectExpr(
        "reply_id",
        "prompt_id",
        "model_name",
        "setup",
        "grade",
        "n_missed",
        "n_extra",
        """CASE WHEN grade = 'Correct' THEN 'none'
                WHEN n_missed + n_extra > 0 THEN 'retrieval'
                ELSE 'generator' END AS fault""",
    )


def grade_answers(answers: DataFrame, key: str, entries: DataFrame) -> DataFrame:
    """Grade stored answers by their ``claims``. Each must include its question's ``wanted``.

    ``n_true`` counts the ground-truth appointments, ``n_claimed`` the claims, and ``n_both`` the
    claims that match such an appointment on every stated field. Each appointment supports at most
    one claim, and they are paired by maximum matching. A null or blank answer is incorrect.
    """
    lookups = {"wanted": materialize(answers.select("wanted").distinct(), "conditions")}
    candidates = _explode_condition_sets(entries.select("record_id", "metadata"))
    ground_truth = join_with_skew_handling(
        candidates, "record_id", lookups, "left_semi"
    ).select(
        "wanted",
        *(
            F.coalesce(keywords.phrase(f"metadata.{f}"), F.lit("")).alias(f)
            for f in CLAIM_FIELDS
        ),
        F.floor(F.col("metadata.scheduled_start_time") / 60_000).alias(MINUTE),
    )
    ground_truth = materialize(ground_truth, "true-appointments")
    true_counts = ground_truth.groupBy("wanted").agg(F.count("*").alias("n_true"))
    answer_claims = claims.claims(answers, key, entries).join(
        answers.select(key, "wanted"), key
    )
    match_counts = matching.matched_counts(answer_claims, key, ground_truth)
    grade = F.when(strip("answer") != "", F.expr(_SET_GRADE.format(found="n_claimed")))
    count_cols = ["n_true", "n_claimed", "n_both"]
    return (
        join_with_skew_handling(answers, key, {"wanted": true_counts})
        .join(match_counts, key, "left")
        .fillna(0, count_cols)
        .select(
            key, "prompt_id", *count_cols, grade.otherwise("Incorrect").alias("grade")
        )
    )


def _explode_condition_sets(entries: DataFrame) -> DataFrame:
    """Explode each entry into one row per condition set it matches, stored in ``wanted``."""
    for name in _CONDITIONS:
        null_and_value = F.expr(f"array_distinct(array(NULL, metadata.{name}))")
        entries = entries.withColumn(name, F.explode(null_and_value))
    with_conditions = entries.dropna(how="all", subset=_CONDITIONS)
    return with_conditions.withColumn("wanted", F.struct(*_CONDITIONS)).drop(
        *_CONDITIONS
    )
