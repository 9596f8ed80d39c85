"""Jobs that parse prompts and retrieve matching records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlore.operators import (
    grading,
    history,
    keywords,
    questions,
    records,
    retrieval,
    spelling,
    wording,
)
from visitlore.operators.approximate import ApproximateIndex, ProbeConfig
from visitlore.operators.blocks import L2, Selection
from visitlore.operators.encoders import DEFAULT_ENCODER, Encoder, embed
from visitlore.operators.entries import with_summary_document
from visitlore.operators.quantised import QuantisedIndex
from visitlore.operators.retrieval import (
    CONTEXT_SIZE,
    SCORE_THRESHOLD,
    SERVICE_SELECTION,
)
from visitlore.operators.similarity import nearest
from visitlore.plans.inputs import (
    read_appointments,
    read_entries,
    read_messages,
    read_prompts,
    read_requests,
)
from visitlore.sources.stored import StoredTable, save
from visitlore.sources.streams import replay_stream
from visitlore.sources.tables import read_scheduling
from visitlore.sources.workspace import materialize, make_unique_path
from visitlore.streaming.runner import process_available

# Defaults for the two baselines that predate filtered search: L2 top-k and an unfiltered threshold.
L2_NEIGHBOURS = 5
UNFILTERED_THRESHOLD = 0.5


def prompt_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's prompt, or report a validation error.

    The body must be a single JSON object with a string ``prompt``, which may be empty.
    """
    return retrieval.with_prompt(read_requests(spark, data_dir)).select(
        "prompt_id",
        F.isnotnull("prompt").alias("is_valid"),
        "prompt",
        F.when(F.isnull("prompt"), retrieval.MISSING_PROMPT).alias("error"),
    )


def extract_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the encrypted patient names and medical record numbers from each prompt.

    Ciphertext has no meaningful embedding, so identifiers are matched exactly instead. Plaintext
    names are not detected.
    """
    return read_prompts(spark, data_dir).select("prompt_id", "names", "mrns")


def metadata_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that match each prompt's patient identifiers.

    ``by_name`` and ``by_mrn`` indicate which identifier matched. A name matches every patient who
    shares it. A prompt without identifiers has no filter and produces no rows.
    """
    return retrieval.patient_matches(
        read_prompts(spark, data_dir), read_entries(spark, data_dir)
    )


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the study and visit template names that each prompt mentions.

    A name matches if its words appear consecutively in the prompt, ignoring case and punctuation.
    For example, "Day 1" matches "day-1" but not "Day 12".
    """
    prompts = retrieval.with_prompt(read_requests(spark, data_dir))
    return keywords.keyword_matches(prompts, read_entries(spark, data_dir))


def misspelt_keyword_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match study and visit template names against each prompt.

    The maximum edit distance is 1 for names of at least 6 characters and 2 for at least 12, so
    "Day 1 Scan" also matches "Day 2 Scan". Only the best match for a span of words is flagged
    ``is_closest`` and is suitable for filtering.
    """
    prompts = retrieval.with_prompt(read_requests(spark, data_dir))
    return spelling.misspelt_matches(prompts, read_entries(spark, data_dir))


def question_conditions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    wording_dir: str | None = None,
) -> DataFrame:
    """Extract and save each question's patient, study and status filters with their visit count.

    The count comes from the scheduling tables, so it is not limited to ten hits. Status cues are
    learned from the annotated requests, with out-of-fold predictions to avoid label leakage.
    Set ``wording_dir`` to a previous run's output to apply its learned cues to new questions.
    """
    output_dir = output_dir or make_unique_path(spark, "questions")
    prompts = read_prompts(spark, data_dir)
    cue_table = StoredTable(
        spark, f"{wording_dir or output_dir}/status_cues", wording.CUE_SCHEMA
    )
    if not wording_dir:
        labelled = grading.filter_annotated(prompts)
        labelled = labelled.withColumn("status", F.col("wanted.appointment_status"))
        cue_table.replace(wording.learn_cues(labelled))
    holdout_fold = F.lit(wording.NO_HOLDOUT) if wording_dir else wording.fold()
    statuses = wording.predict_statuses(
        prompts, cue_table.required().read(), holdout_fold
    )
    tables = read_scheduling(spark, data_dir, questions.SOURCES)
    return save(
        questions.conditions(prompts, statuses, tables), f"{output_dir}/conditions"
    )


def topk_inner_product(
    spark: SparkSession, data_dir: str, k: int = CONTEXT_SIZE
) -> DataFrame:
    """Return each request's exact top-k records by inner product over the whole collection.

    No filter or threshold is applied. As in all searches, ties are broken by ascending
    ``record_id``, and rows with invalid vectors are excluded.
    """
    return nearest(
        read_requests(spark, data_dir), read_entries(spark, data_dir), Selection(k)
    )


def topk_l2(spark: SparkSession, data_dir: str, k: int = L2_NEIGHBOURS) -> DataFrame:
    """Return each request's exact top-k records by squared Euclidean distance.

    Vectors are not normalised, so the ranking can differ from the inner product ranking unless
    they already have unit length.
    """
    requests = read_requests(spark, data_dir)
    entries = read_entries(spark, data_dir)
    hits = nearest(requests, entries, Selection(k, metric=L2))
    return hits.selectExpr("prompt_id", "record_id", "rank", "abs(score) AS distance")


def threshold_search(
    spark: SparkSession, data_dir: str, threshold: float = UNFILTERED_THRESHOLD
) -> DataFrame:
    """Rank all records whose inner product with a request is at least the threshold.

    There is no top-k limit, so a question about a whole study retrieves all its visits.
    """
    requests = read_requests(spark, data_dir)
    entries = read_entries(spark, data_dir)
    return nearest(requests, entries, Selection(threshold=threshold))


def filtered_search(
    spark: SparkSession,
    data_dir: str,
    k: int = CONTEXT_SIZE,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Retrieve each question's hits as the service does: patient filter, top-k, then threshold.

    A question that identifies patients is scored only against their records, and has no hits if
    they have no records. Hits include their documents and are ranked by descending score.
    """
    prompts = read_prompts(spark, data_dir)
    entries = read_entries(spark, data_dir)
    selection = Selection(k, threshold)
    return retrieval.filtered_search(prompts, entries, selection, columns=["document"])


def filtered_threshold_search(
    spark: SparkSession, data_dir: str, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Rank all records that pass each question's patient filter and the threshold.

    The top ten are the hits of ``filtered_search``; the rest are those its top-k limit drops.
    """
    prompts = read_prompts(spark, data_dir)
    entries = read_entries(spark, data_dir)
    return retrieval.filtered_search(prompts, entries, Selection(threshold=threshold))


def distance_scored_search(
    spark: SparkSession, data_dir: str, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Reproduce a service that mistakes its vector store's distance (1 - score) for a similarity.

    Distant candidates are kept and ranked by descending distance. ``is_intended`` flags the hits
    that ``filtered_search`` also returns, which shows the impact of migrating from such a service.
    """
    prompts = read_prompts(spark, data_dir)
    entries = read_entries(spark, data_dir)
    rank_window = Window.partitionBy("prompt_id").orderBy(
        F.desc("distance"), "record_id"
    )
    return (
        retrieval.filtered_search(prompts, entries, Selection(CONTEXT_SIZE))
        .withColumn("distance", 1 - F.col("score"))
        .filter(F.col("distance") >= threshold)
        .select(
            "prompt_id",
            "record_id",
            F.row_number().over(rank_window).alias("rank"),
            "distance",
            (F.col("score") >= threshold).alias("is_intended"),
        )
    )


def keyword_filtered_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve hits filtered by patient and by the studies and templates each prompt mentions.

    A record must belong to one of the mentioned studies and to one of the mentioned templates. If
    a question mentions neither, its hits are the same as in ``filtered_search``.
    """
    prompts = read_prompts(spark, data_dir)
    entries = read_entries(spark, data_dir)
    return retrieval.keyword_filtered_search(prompts, entries)


def snapshot_question_search(
    spark: SparkSession,
    data_dir: str,
    k: int = CONTEXT_SIZE,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Return each question's top-k appointments from the snapshot, without a vector collection.

    Appointments are rendered and embedded at query time and their vectors are not stored, which
    suits a one-off batch. No threshold is applied, since a suitable value depends on the encoder.
    """
    prompts = read_prompts(spark, data_dir).select(
        "prompt_id", "names", "mrns", embed("prompt", encoder).alias("embedding")
    )
    documents = with_summary_document(read_appointments(spark, data_dir, spread=True))
    appointments = documents.withColumn("record_id", F.col("appointment_id"))
    hits = retrieval.filtered_search(
        materialize(prompts, "embedded-prompts"),
        appointments,
        Selection(k),
        encoder=encoder,
    )
    return hits.selectExpr(
        "prompt_id", "rank", "record_id AS appointment_id", "round(score, 6) AS score"
    )


def service_history_replay(
    spark: SparkSession,
    data_dir: str,
    k: int = CONTEXT_SIZE,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Run a point-in-time search over record versions, as of when each question was asked.

    Only summary messages logged by that time are searched. ``seq`` identifies the version, and
    ``superseded`` flags records with a later write. Use this to audit past answers or to find
    those based on stale records. No threshold is applied.
    """
    messages = read_messages(spark, data_dir)
    events = records.summary_events(messages)
    span = records.stretch_span(messages)
    versions = history.record_versions(events, span)
    return history.point_in_time_search(
        read_prompts(spark, data_dir), versions, encoder, k
    )


def ann_topk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an ANN index and return each request's top ten records that score at least 0.4.

    Scores are exact. Only cells likely to improve on a request's initial hits are probed.
    """
    index = _build_index(spark, data_dir, output_dir)
    return index.search(read_requests(spark, data_dir), SERVICE_SELECTION)


def quantised_topk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ``ann_topk`` search on a quantised index one tenth the size of the full vectors.

    The quantised codes select candidates, and only those records are read from the collection.
    """
    index = _build_quantised_index(spark, data_dir, output_dir)
    return index.search(read_requests(spark, data_dir), SERVICE_SELECTION)


def bounded_threshold_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = UNFILTERED_THRESHOLD,
) -> DataFrame:
    """Return exactly the hits of ``threshold_search`` in one pass over a quantised index.

    A cell or record is pruned only if its stored radius proves it cannot meet the threshold. Whole
    cells are pruned where records are tightly clustered. Elsewhere the codes are compared, and only
    the few remaining candidates are scored from their full vectors.
    """
    index = _build_quantised_index(spark, data_dir, output_dir, ProbeConfig(exact=True))
    return index.search(read_requests(spark, data_dir), Selection(threshold=threshold))


def ann_threshold_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = UNFILTERED_THRESHOLD,
) -> DataFrame:
    """Build an ANN index and return nearly all records that meet the threshold.

    Some ``threshold_search`` hits may be missed, but there are no false positives.
    """
    index = _build_index(spark, data_dir, output_dir)
    selection = Selection(threshold=threshold)
    return index.search(read_requests(spark, data_dir), selection, ranked=False)


def ann_filtered_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``filtered_search`` with an ANN index so that it scales to very large collections.

    Questions with patient identifiers use exact search; all others use the index.
    """
    prompts = read_prompts(spark, data_dir)
    entries = read_entries(spark, data_dir)
    index = _build_quantised_index(spark, data_dir, output_dir)
    return retrieval.filtered_search(
        prompts, entries, index=index, columns=["document"]
    )


def stream_ann_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    arriving: DataFrame | None = None,
) -> DataFrame:
    """Build an ANN index incrementally from a stream of entries, then run the ``ann_topk`` search.

    ``arriving`` is the input stream; if omitted, the exported files are replayed in ``batches``
    micro-batches. The index is searchable after each batch, and recall is as good for later
    entries as for earlier ones.
    """
    output_dir = output_dir or make_unique_path(spark, "approximate")
    index = ApproximateIndex(spark, output_dir)
    arriving = arriving or replay_stream(spark, data_dir, "vector_entry", batches)
    process_available(arriving, index.add, f"{output_dir}/approximate_progress")
    return index.search(read_requests(spark, data_dir), SERVICE_SELECTION).drop("rank")


def _build_index(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> ApproximateIndex:
    index = ApproximateIndex(
        spark, output_dir or make_unique_path(spark, "approximate")
    )
    index.build(read_entries(spark, data_dir))
    return index


def _build_quantised_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    probing: ProbeConfig = ProbeConfig(),
) -> QuantisedIndex:
    load_entries = partial(read_entries, spark, data_dir)
    index_dir = output_dir or make_unique_path(spark, "quantised")
    index = QuantisedIndex(spark, index_dir, load_entries, probing=probing)
    index.build(load_entries())
    return index
