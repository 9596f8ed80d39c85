"""Jobs that generate training pairs, fine-tune the encoder and apply the tuned model."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from visitlore.operators import (
    entries,
    grading,
    metrics,
    pairs,
    prose,
    retrieval,
    term_weights,
    tuning,
)
from visitlore.operators.blocks import Selection
from visitlore.operators.encoders import DEFAULT_ENCODER, Encoder, embed
from visitlore.operators.matrices import load_matrix, save_matrix
from visitlore.operators.models import (
    LinearAdapter,
    Model,
    TunedEncoder,
    WordVectors,
    with_frozen_vectors,
)
from visitlore.operators.onnx_encoder import MODEL_FILE, OnnxEncoder
from visitlore.operators.pairs import DEFAULT_SEED, PAIR_COLUMNS, QUICK_RUN_ROWS
from visitlore.operators.summaries import APPOINTMENT, tables_for_visits, with_lookups
from visitlore.plans import indexing, summaries
from visitlore.plans.inputs import (
    read_appointments,
    read_entries,
    read_prompts,
    read_questions,
    read_requests,
)
from visitlore.schemas import ddl
from visitlore.sources.collection import VectorCollection
from visitlore.sources.files import Folder
from visitlore.sources.stored import StoredTable, save
from visitlore.sources.tables import read_scheduling, read_table
from visitlore.sources.workspace import materialize, make_unique_path

log = logging.getLogger(__name__)


def training_limit(
    spark: SparkSession, data_dir: str, rows: int = QUICK_RUN_ROWS
) -> DataFrame:
    """Select the lowest-id appointments for a quick tuning run, limiting before the lookup joins."""
    tables = read_scheduling(spark, data_dir, APPOINTMENT.sources)
    first_visits = tables["booked_visit"].orderBy("id").limit(rows)
    return APPOINTMENT.build(tables_for_visits(tables, first_visits))


def training_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each appointment as a training passage.

    Unlike documents, passages omit ids and the medical record number, since an encoder cannot
    learn from them.
    """
    appointments = read_appointments(spark, data_dir, spread=True)
    return appointments.select("appointment_id", prose.training_text().alias("passage"))


def query_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a synthetic query from each appointment's status, reason and study.

    ``rule_number`` identifies the matching rule in ``INTENT_RULES``. Synthetic queries are used
    because there are too few real questions to train on.
    """
    sources = [
        "booked_visit",
        "study",
        "appointment_status",
        "appointment_status_reason",
    ]
    tables = read_scheduling(spark, data_dir, sources)
    visits = prose.with_intent(with_lookups(tables["booked_visit"], tables))
    return visits.selectExpr("id AS appointment_id", "rule_number", "base_query")


def query_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each distinct training query into its paraphrases.

    Paraphrases teach the encoder synonyms such as visit/appointment and subject/patient.
    ``n_appointments`` counts the appointments that share the query.
    """
    return (
        query_intent(spark, data_dir)
        .groupBy("base_query")
        .count()
        .select(
            "base_query",
            F.explode(prose.query_variants(F.col("base_query"))).alias("variant"),
            F.col("count").alias("n_appointments"),
        )
    )


def positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each appointment's passage with every paraphrase of its query.

    Pairs are labelled 1. Appointments with an empty passage are skipped.
    """
    examples = pairs.examples(read_appointments(spark, data_dir, spread=True))
    return pairs.positive_pairs(examples).select(
        "appointment_id", "query_text", "passage", "label"
    )


def negative_pairs(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Pair each appointment's query with a randomly sampled passage.

    Pairs are labelled 0. ``kept`` is false if the sample is the appointment itself or an empty
    passage. Sampling is deterministic for a given seed, regardless of partitioning.
    """
    return pairs.negative_draws(
        _materialize_examples(spark, data_dir), seed
    ).selectExpr(
        "appointment_id",
        "query_text",
        "passage_id AS drawn_id",
        "passage",
        "kept",
        "label",
    )


def training_pairs_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    rows: int | None = None,
    negatives: int = 1,
    summary_dir: str | None = None,
) -> DataFrame:
    """Save all positive and negative pairs, and return pair statistics per appointment.

    ``negatives`` sets the number of negative samples per appointment; the result shows the one with
    the lowest id. Appointments are read from the snapshot, or from the maintained summary in
    ``summary_dir``. For a quick run, ``rows`` limits the input to that many lowest-id appointments.
    """
    examples = _materialize_examples(spark, data_dir, rows, summary_dir)
    saved_pairs, _, _ = _export_pairs(
        examples, output_dir or make_unique_path(spark, "pairs"), seed, negatives
    )
    return _with_pair_stats(examples, saved_pairs).drop("negative_ids")


def stored_summary_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    negatives: int = 1,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Refresh the appointment summary, then build training pairs, an index and an audit from it.

    Saves the pairs, a new collection and the ``drift_audit`` of the exported collection, all based
    on the same current appointments. The result joins the three outputs per appointment.
    """
    output_dir = output_dir or make_unique_path(spark, "export")
    summaries.appointment_summary_maintain(spark, data_dir, output_dir)
    examples = _materialize_examples(spark, data_dir, summary_dir=output_dir)
    saved_pairs, _, _ = _export_pairs(examples, output_dir, seed, negatives)
    indexing.index_backfill(
        spark, data_dir, output_dir, encoder, summary_dir=output_dir
    )
    indexed = VectorCollection(spark, output_dir, encoder).joinable()
    audit = indexing.index_drift_audit(spark, data_dir, summary_dir=output_dir)
    pair_stats = saved_pairs.groupBy("appointment_id").agg(
        F.expr("count_if(label = 1) AS n_positive"),
        F.expr(
            "sort_array(collect_list(if(label = 0, passage_id, NULL))) AS negative_ids"
        ),
    )
    # Join on the collection's bucket key, so passages are shuffled once and documents not at all.
    return (
        indexed.select("record_id", "document")
        .join(entries.with_record_id(examples), "record_id")
        .join(save(audit, f"{output_dir}/drift_audit"), "record_id")
        .join(
            entries.with_record_id(pair_stats).drop("appointment_id"),
            "record_id",
            "left",
        )
        .selectExpr(
            "appointment_id",
            "document",
            "state AS index_state",
            "base_query",
            "passage",
            "CAST(coalesce(n_positive, 0) AS int) AS n_positive",
            "coalesce(negative_ids, array()) AS negative_ids",
        )
    )


def train_val_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly split the labelled pairs into training and validation sets of exact sizes.

    The validation set holds 15%, rounded down. The split is deterministic for a given seed.
    """
    labelled_pairs = read_table(spark, data_dir, "training_pair").select(
        "pair_id", "label"
    )
    return pairs.with_split(labelled_pairs, seed)


def minibatch_assign(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the labelled pairs to minibatches, reshuffling every epoch.

    Returns one row per pair and epoch, with its ``position`` and ``batch``, for use by a trainer
    outside Spark. The last batch of an epoch may be smaller.
    """
    return pairs.minibatches(read_table(spark, data_dir, "training_pair"), seed)


def encoder_finetune(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    steps_per_epoch: int = tuning.Schedule.steps_per_epoch,
    batch_size: int | None = None,
) -> DataFrame:
    """Fine-tune an adapter on the labelled pairs; save all metrics and the best checkpoint.

    The adapter is a linear map over the pairs' stored embeddings, so the encoder is not needed.
    Returns one row before training and one after every half epoch. ``is_best`` marks the trained
    checkpoint with the highest Spearman correlation. ``batch_size`` overrides ``steps_per_epoch``.
    """
    schedule = tuning.Schedule(
        seed=seed, steps_per_epoch=steps_per_epoch, batch_size=batch_size
    )
    labelled_pairs = read_table(spark, data_dir, "training_pair")
    weights_dir = f"{output_dir or make_unique_path(spark, 'tuning')}/adapter"
    embedded_pairs = with_frozen_vectors(labelled_pairs)
    return _tune_adapter(
        embedded_pairs, labelled_pairs.count(), LinearAdapter(), schedule, weights_dir
    )


def word_vector_finetune(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    steps_per_epoch: int = tuning.Schedule.steps_per_epoch,
    batch_size: int | None = None,
    pairs_dir: str | None = None,
) -> DataFrame:
    """Fine-tune hashed word vectors on the pairs' text, and save the best checkpoint.

    The model is initialized from the offline encoder and learns synonyms. The result has the same
    format as ``encoder_finetune``. If ``pairs_dir`` is set, pairs are read from the output of
    ``training_pairs_export`` instead of the data directory.
    """
    schedule = tuning.Schedule(
        seed=seed, steps_per_epoch=steps_per_epoch, batch_size=batch_size
    )
    if pairs_dir:
        labelled_pairs = _open_pair_table(spark, pairs_dir).required().read()
    else:
        labelled_pairs = read_table(spark, data_dir, "training_pair")
    output_dir = output_dir or make_unique_path(spark, "tuning")
    return _tune_adapter(
        labelled_pairs,
        labelled_pairs.count(),
        WordVectors(),
        schedule,
        f"{output_dir}/encoder",
    )


def embed_with_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Embed all documents and prompts with a saved sentence encoder, using ``embed_text``.

    ``model_dir`` holds a pretrained ONNX model or the weights saved by ``word_vector_finetune``.
    If it is omitted, that job runs first to tune an encoder on the labelled pairs.
    """
    if not model_dir:
        word_vector_finetune(
            spark, data_dir, tuned_dir := make_unique_path(spark, "tuning")
        )
        model_dir = f"{tuned_dir}/encoder"
    if Folder(spark, model_dir).exists(MODEL_FILE):
        encoder = OnnxEncoder.distribute(spark, model_dir)
    else:
        encoder = TunedEncoder(WordVectors(), load_matrix(spark, model_dir))
    return indexing.embed_text(spark, data_dir, encoder)


def summary_to_tuned_encoder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Generate pairs from the snapshot, fine-tune an adapter, and validate before and after.

    Returns the validation loss and correlation of the ``frozen`` and ``tuned`` encoders.
    Saves the pairs and the final weights.
    """
    output_dir = output_dir or make_unique_path(spark, "tuning")
    examples = _materialize_examples(spark, data_dir)
    saved_pairs, n_positive, n_negative = _export_pairs(examples, output_dir, seed)
    embedded_pairs = with_frozen_vectors(saved_pairs, encoder)
    model = LinearAdapter(encoder.width)
    # Keep pairs that share a passage together, so each batch projects the passage only once.
    schedule = tuning.Schedule(seed=seed, shuffled_by="passage_id")
    with tuning.sharded(embedded_pairs, n_positive + n_negative, schedule) as shards:
        split = pairs.with_split(shards, seed)
        train = split.filter("split = 'train'")
        validation = split.filter("split = 'validation'")
        initial_weights, *_, tuned_weights = tuning.fit(train, model, schedule)
        scored = tuning.checkpoint_cosines(
            validation, model, [initial_weights, tuned_weights]
        )
        cosines = materialize(scored, "cosines")
    save_matrix(spark, tuned_weights, f"{output_dir}/adapter")

    def build_metrics_struct(evaluation: int, encoder_name: str):
        in_evaluation = F.col("evaluation") == evaluation
        return F.struct(
            F.lit(encoder_name).alias("encoder"),
            F.lit(n_positive).cast("bigint").alias("n_positive"),
            F.lit(n_negative).cast("bigint").alias("n_negative"),
            F.count_if(in_evaluation).alias("n_val"),
            metrics.mean_loss(in_evaluation).alias("val_loss"),
            metrics.pearson(in_evaluation).alias("pearson"),
        )

    val_metrics = cosines.agg(
        F.array(
            build_metrics_struct(0, "frozen"), build_metrics_struct(1, "tuned")
        ).alias("outcomes")
    )
    return val_metrics.select(F.inline("outcomes"))


def encoder_apply(
    spark: SparkSession, data_dir: str, adapter_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a saved adapter to the document and request embeddings.

    Saves the re-embedded collection. Invalid embeddings become null.
    """
    adapted_embedding = tuning.adapt("embedding", load_matrix(spark, adapter_dir))
    documents = _reindex_entries(
        spark,
        data_dir,
        adapted_embedding,
        output_dir or make_unique_path(spark, "adapted"),
    )
    prompts = read_requests(spark, data_dir).withColumn("embedding", adapted_embedding)
    return documents.selectExpr(
        "'document' AS side", "record_id AS text_id", "embedding"
    ).union(prompts.selectExpr("'prompt'", "CAST(prompt_id AS string)", "embedding"))


def retune_and_reindex(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune the encoder, re-embed documents and prompts, and evaluate retrieval before and after.

    Lower loss does not guarantee better retrieval, so compare the two rows before deploying the
    weights. The re-embedded collection is saved to ``reindexed``.
    """
    output_dir = output_dir or make_unique_path(spark, "tuning")
    encoder_finetune(spark, data_dir, output_dir, seed)
    weights = load_matrix(spark, f"{output_dir}/adapter")
    adapted_embedding = F.coalesce(tuning.adapt("embedding", weights), "embedding")
    prompts = retrieval.valid_prompts(
        grading.filter_annotated(read_requests(spark, data_dir))
    )
    questions = read_questions(spark, data_dir)

    def evaluate_retrieval(
        encoder_name: str, queries: DataFrame, corpus: DataFrame
    ) -> DataFrame:
        hits = retrieval.filtered_search(queries, corpus, columns=["metadata"])
        return grading.retrieval_scores(questions, hits).selectExpr(
            f"'{encoder_name}' AS encoder",
            "n_graded",
            "n_correct",
            "n_partial",
            "n_incorrect",
            "weighted_score",
        )

    reindexed = _reindex_entries(spark, data_dir, adapted_embedding, output_dir)
    baseline = evaluate_retrieval("frozen", prompts, read_entries(spark, data_dir))
    return baseline.unionByName(
        evaluate_retrieval(
            "tuned", prompts.withColumn("embedding", adapted_embedding), reindexed
        )
    )


def term_weighted_reindex(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Re-embed documents and prompts with IDF weights, and evaluate retrieval before and after.

    Documents are mostly boilerplate, which outweighs the terms relevant to a question. Returns one
    row per request for both the ``plain`` hashing encoder and the ``weighted`` one, with the top ten
    records and, for annotated requests, their grade. Saves the weights and the collection.
    """
    output_dir = output_dir or make_unique_path(spark, "weighting")
    exported = read_table(spark, data_dir, "vector_entry", spread=True).drop(
        "embedding"
    )
    save(
        term_weights.fit_idf_weights(exported),
        weights_dir := f"{output_dir}/term_weights",
    )
    encoder = term_weights.TermWeightedEncoder.load(spark, weights_dir)
    collection = VectorCollection(spark, f"{output_dir}/reindexed", encoder)
    reembedded = encoder.with_embedding(exported, "record_id", "document")
    collection.replace(entries.from_export(reembedded))
    prompts = read_prompts(spark, data_dir).select(
        "prompt_id", "prompt", "names", "mrns"
    )
    questions = read_questions(spark, data_dir)

    def evaluate_retrieval(
        encoder_name: str, queries: DataFrame, corpus: DataFrame, **options
    ) -> DataFrame:
        queries = materialize(queries, "prompts")
        top_k = Selection(retrieval.CONTEXT_SIZE)
        hits = retrieval.filtered_search(
            queries, corpus, top_k, columns=["metadata"], **options
        )
        hit_lists = grading.graded_hit_lists(
            queries, questions, materialize(hits, "hits")
        )
        return hit_lists.select(
            "prompt_id", F.lit(encoder_name).alias("encoder"), *hit_lists.columns[1:]
        )

    plain_prompts = prompts.withColumn("embedding", embed("prompt"))
    weighted_prompts = encoder.with_embedding(prompts, "prompt_id", "prompt")
    baseline = evaluate_retrieval(
        "plain", plain_prompts, exported, encoder=DEFAULT_ENCODER
    )
    return baseline.union(
        evaluate_retrieval("weighted", weighted_prompts, collection.searchable())
    )


def _reindex_entries(
    spark: SparkSession, data_dir: str, embedding: Column, output_dir: str
) -> DataFrame:
    """Save the exported entries with new embeddings to a separate collection and read them back."""
    exported = read_entries(spark, data_dir).withColumn("embedding", embedding)
    collection = VectorCollection(spark, f"{output_dir}/reindexed")
    collection.replace(entries.from_export(exported))
    return collection.current()


def _tune_adapter(
    labelled_pairs: DataFrame,
    max_rows: int,
    model: Model,
    schedule: tuning.Schedule,
    weights_dir: str,
) -> DataFrame:
    """Train the model, then save the best validation checkpoint and all evaluation metrics."""
    model_inputs = labelled_pairs.select("pair_id", "label", *model.columns)
    with tuning.sharded(model_inputs, max_rows, schedule) as shards:
        split = pairs.with_split(shards, schedule.seed)
        checkpoints = tuning.fit(split.filter("split = 'train'"), model, schedule)
        cosines = materialize(
            tuning.checkpoint_cosines(split, model, checkpoints), "cosines"
        )

    evaluations = materialize(
        tuning.checkpoint_metrics(cosines, len(checkpoints)), "evaluations"
    )
    best_index = tuning.best_evaluation(evaluations)
    save_matrix(labelled_pairs.sparkSession, checkpoints[best_index], weights_dir)
    flagged_evaluations = evaluations.withColumn(
        "is_best", F.col("evaluation") == best_index
    )
    return save(flagged_evaluations, f"{weights_dir}_metrics")


def _materialize_examples(
    spark: SparkSession,
    data_dir: str,
    rows: int | None = None,
    summary_dir: str | None = None,
) -> DataFrame:
    if rows is None:
        appointments = read_appointments(
            spark, data_dir, spread=True, summary_dir=summary_dir
        )
    elif summary_dir:
        summary = read_appointments(spark, data_dir, summary_dir=summary_dir)
        appointments = summary.orderBy("appointment_id").limit(rows)
    else:
        appointments = training_limit(spark, data_dir, rows)
    return materialize(pairs.examples(appointments), "examples")


def _with_pair_stats(examples: DataFrame, saved_pairs: DataFrame) -> DataFrame:
    """Add the positive pair count and the sampled negatives to each example."""
    pair_stats = saved_pairs.groupBy("appointment_id").agg(
        F.expr("count_if(label = 1) AS n_positive"),
        F.expr(
            "sort_array(collect_list(if(label = 0, (passage_id, passage), NULL))) AS drawn"
        ),
    )
    return examples.join(pair_stats, "appointment_id", "left").selectExpr(
        *examples.columns,
        "CAST(coalesce(n_positive, 0) AS int) AS n_positive",
        "get(drawn, 0).passage_id AS negative_id",
        "get(drawn, 0).passage AS negative_passage",
        "coalesce(drawn.passage_id, array()) AS negative_ids",
    )


def _open_pair_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/training_pairs", ddl(PAIR_COLUMNS))


def _export_pairs(
    examples: DataFrame, output_dir: str, seed: int, negatives: int = 1
) -> tuple[DataFrame, int, int]:
    """Write the training pairs and return the saved rows with the positive and negative counts."""
    table = _open_pair_table(examples.sparkSession, output_dir)
    observation = Observation()
    counts = F.expr("count_if(label = 1) AS positive"), F.expr(
        "count_if(label = 0) AS negative"
    )
    table.replace(
        pairs.training_pairs(examples, seed, negatives).observe(observation, *counts)
    )
    n_positive, n_negative = (
        observation.get.get(name, 0) for name in ("positive", "negative")
    )
    log.info("Saved %d positive and %d negative pairs", n_positive, n_negative)
    return table.read(), n_positive, n_negative
