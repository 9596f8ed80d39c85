"""Jobs that evaluate the encoder, the retrieval setups and the language models."""

from __future__ import annotations

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlore.operators import answers, grading, indexes, intervals, metrics, retrieval
from visitlore.operators.approximate import ApproximateIndex
from visitlore.operators.balance import join_multiplied
from visitlore.operators.blocks import L2, Selection
from visitlore.operators.encoders import embed
from visitlore.operators.pairs import DEFAULT_SEED
from visitlore.operators.postings import PostingIndex
from visitlore.operators.quantised import QuantisedIndex
from visitlore.operators.similarity import nearest
from visitlore.plans.inputs import (
    read_entries,
    read_prompts,
    read_questions,
    read_requests,
)
from visitlore.plans.search import L2_NEIGHBOURS, UNFILTERED_THRESHOLD
from visitlore.sources.stored import save
from visitlore.sources.tables import read_table
from visitlore.sources.workspace import materialize, make_unique_path, run_concurrently


def cosine_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared error between cosine similarity and label on the labelled pairs.

    This is the fine-tuning loss, reported overall and by label. A pair is skipped if either vector
    is invalid or zero.
    """
    return metrics.cosine_loss(
        metrics.pair_cosines(read_table(spark, data_dir, "training_pair"))
    )


def similarity_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations between cosine similarity and label.

    They measure how well the encoder separates matches from non-matches, independent of threshold.
    Both are null if either the similarities or the labels are constant.
    """
    scored_pairs = _score_pairs(spark, data_dir)
    n_scored, pearson = scored_pairs.agg(F.count("*"), metrics.pearson()).first()
    return metrics.spearman(scored_pairs).select(
        F.lit(n_scored).cast("bigint").alias("n_scored"),
        F.lit(pearson).cast("double").alias("pearson"),
        "spearman",
    )


def approx_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Spearman correlation between cosine similarity and label without a sort.

    The estimate is within 0.01 of the exact value, and cheap enough to run on every checkpoint.
    """
    n_scored, estimate = metrics.approx_spearman(_score_pairs(spark, data_dir))
    row = {
        "n_scored": [n_scored],
        "approx_spearman": pa.array([estimate], pa.float64()),
    }
    return spark.createDataFrame(pa.table(row))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall on the labelled pairs at each candidate search threshold.

    There is one row per 5% step. Pairs are scored by inner product, as in the search. Retune the
    threshold for each encoder.
    """
    return metrics.threshold_sweep(read_table(spark, data_dir, "training_pair"))


def evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the grade counts and weighted accuracy of each language model and setup.

    A correct answer scores 1 and a partially correct one 0.5. Runs differ in size, so compare them
    by ``score_ratio`` rather than by the sum.
    """
    report = grading.system_scores(read_table(spark, data_dir, "model_reply"))
    return save(
        report, f"{output_dir or make_unique_path(spark, 'report')}/evaluation_report"
    )


def score_confidence_intervals(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    confidence: float = intervals.CONFIDENCE,
) -> DataFrame:
    """Bootstrap a confidence interval for the ``score_ratio`` of each language model and setup.

    A small run can rank first by chance. The interval shows how much the ratio would vary with a
    different sample of prompts. It has zero width if all of a run's prompts have the same score.
    """
    graded = grading.explode_by_system(read_table(spark, data_dir, "model_reply"))
    return intervals.bootstrap_score_intervals(graded, grading.SYSTEM, seed, confidence)


def grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the manually graded answers, pivoted by retrieval setup.

    There is one row per grade. Grade matching ignores case and surrounding whitespace, and unknown
    grades are excluded.
    """
    return grading.grade_counts(read_table(spark, data_dir, "model_reply"))


def paired_setup_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of retrieval setups on the prompts graded under both.

    Overall totals favour a setup that was tested on easier prompts. This reports scores and wins
    per model and setup pair on shared prompts only, using the latest attempt at each.
    """
    return grading.paired_comparison(read_table(spark, data_dir, "model_reply"))


def retrieval_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each annotated question's hits against the records that match its conditions.

    The grade is ``Correct`` if the two sets are equal, ``Partially Correct`` if they overlap, and
    otherwise ``Incorrect``. This separates retrieval errors from language model errors.
    """
    prompts = retrieval.valid_prompts(
        grading.filter_annotated(read_requests(spark, data_dir))
    )
    hits = retrieval.filtered_search(
        prompts, read_entries(spark, data_dir), columns=["metadata"]
    )
    return grading.grade_retrieval(read_questions(spark, data_dir), hits)


def retrieval_setup_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and score the three retrieval setups on all annotated questions.

    The setups are ``topk_l2``, ``threshold_search`` and ``filtered_search``, graded as in
    ``retrieval_grade``.
    """
    requests = grading.filter_annotated(read_requests(spark, data_dir))
    entries = read_entries(spark, data_dir)
    questions = read_questions(spark, data_dir)
    hits_by_setup = {
        setup: _retrieve_hits(setup, requests, entries) for setup in grading.SETUPS
    }
    scores = (
        grading.retrieval_scores(questions, hits).selectExpr(f"'{name}' AS setup", "*")
        for name, hits in hits_by_setup.items()
    )
    return reduce(DataFrame.unionByName, scores).drop("n_graded")


def index_recall_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each index type against exact search over all requests.

    ``recall`` is the fraction of exact hits found, and ``pair_share`` is the fraction of
    request-record pairs scanned. The dense indexes search the stored vectors with the service's
    settings. The inverted index returns the top 10 by hashed word features, for questions without
    a patient filter. The audit compares all pairs, so run it on a sample collection.
    """
    audit_dir = make_unique_path(spark, "audit")
    load_entries = partial(read_entries, spark, data_dir)
    unfiltered_prompts = read_prompts(spark, data_dir).filter(
        "size(names) + size(mrns) = 0"
    )
    hashed_args = (
        unfiltered_prompts.withColumn("embedding", embed("prompt")),
        load_entries().withColumn("embedding", embed("document")),
        Selection(retrieval.CONTEXT_SIZE),
    )
    dense_args = (
        read_requests(spark, data_dir),
        load_entries(),
        retrieval.SERVICE_SELECTION,
    )
    audits = [
        partial(indexes.audit, ApproximateIndex(spark, audit_dir), *dense_args),
        partial(
            indexes.audit, QuantisedIndex(spark, audit_dir, load_entries), *dense_args
        ),
        partial(indexes.audit, PostingIndex(spark, audit_dir), *hashed_args),
    ]
    return reduce(DataFrame.union, run_concurrently(spark, audits))


def answer_fault_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute errors in manually graded answers to retrieval or to the language model.

    Each retrieval setup is rerun on only the questions it was tested with. ``n_missed`` and
    ``n_extra`` compare its hits with the ground truth. An answer that is not fully correct is
    attributed to ``retrieval`` if they differ, and to the ``generator`` otherwise.
    """
    replies = grading.graded_replies(read_table(spark, data_dir, "model_reply"))
    requests = grading.filter_annotated(read_requests(spark, data_dir))
    entries = read_entries(spark, data_dir)
    questions = read_questions(spark, data_dir)

    def grade_setup(setup: str) -> DataFrame:
        prompt_ids = (
            replies.filter(F.col("setup") == setup).select("prompt_id").distinct()
        )
        setup_requests = materialize(
            requests.join(prompt_ids, "prompt_id", "left_semi"), "tried"
        )
        graded = grading.grade_retrieval(
            questions, _retrieve_hits(setup, setup_requests, entries)
        )
        return graded.withColumn("setup", F.lit(setup))

    retrieval_grades = reduce(DataFrame.union, map(grade_setup, grading.SETUPS))
    return grading.attribute_faults(replies, retrieval_grades)


def answer_text_grading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each recorded model reply to an annotated question by the appointments it describes.

    ``n_true`` counts ground-truth appointments, ``n_claimed`` those described, and ``n_both`` those
    described with the correct template, study, status and start time. Matching is lexical, not
    semantic, and is meant for volumes too large to review manually. Failed calls are incorrect.
    """
    replies = answers.assemble_replies(
        read_table(spark, data_dir, "model_reply", spread=True)
    )
    answers_df = replies.selectExpr(
        "reply_id", "prompt_id", "if(failed, NULL, answer) AS answer"
    )
    return _grade_answers(answers_df, "reply_id", data_dir)


def saved_answer_grading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each saved answer to an annotated question, as ``answer_text_grading`` does.

    These answers were served to users without review, so the grades show where the service omits
    appointments, hallucinates them or wrongly reports that they do not exist.
    """
    return _grade_answers(
        read_table(spark, data_dir, "saved_answer"), "answer_id", data_dir
    )


def _grade_answers(answers_df: DataFrame, key: str, data_dir: str) -> DataFrame:
    spark = answers_df.sparkSession
    requests = read_requests(spark, data_dir)
    studies = read_table(spark, data_dir, "study")
    joined = join_multiplied(
        answers_df, grading.annotated_questions(requests, studies), "prompt_id"
    )
    return grading.grade_answers(
        materialize(joined, "answers"), key, read_entries(spark, data_dir)
    )


def _retrieve_hits(setup: str, requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Run one of the ``SETUPS`` and return its hits with their ``metadata``."""
    options = {"columns": ["metadata"], "ranked": False}
    match setup:
        case "l2_top5":
            return nearest(
                requests, entries, Selection(L2_NEIGHBOURS, metric=L2), **options
            )
        case "ip_050":
            return nearest(
                requests, entries, Selection(threshold=UNFILTERED_THRESHOLD), **options
            )
    return retrieval.filtered_search(
        retrieval.valid_prompts(requests), entries, **options
    )


def _score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    cosines = metrics.pair_cosines(read_table(spark, data_dir, "training_pair"))
    return materialize(cosines, "cosines").filter("cosine IS NOT NULL")
