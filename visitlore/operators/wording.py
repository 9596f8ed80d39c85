"""Learn which n-grams indicate the requested appointment status from annotated questions.

The model is a decision list (Yarowsky, 1994) of unigrams and bigrams. Each annotated question
supports only the n-gram that best predicts its status, so a study name that co-occurs with a status
by chance does not become a cue. The prediction is the status of the strongest matching cue, if any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlore.functions.binding import let
from visitlore.functions.identifiers import TOKEN_PATTERN
from visitlore.functions.text import words
from visitlore.operators.balance import join_multiplied
from visitlore.operators.ordering import seeded_hash
from visitlore.sources.workspace import materialize

CUE_SCHEMA = "held_out int, cue string, status string, strength double"

# One decision list is trained per held-out fold, plus one on all questions.
FOLDS = 10
NO_HOLDOUT = -1

# A cue's strength is its precision, smoothed by adding this many negative examples.
_SMOOTHING = 5
_MIN_SUPPORT = 2


def fold() -> Column:
    return F.pmod(seeded_hash(0, "fold", "prompt_id"), F.lit(FOLDS)).cast("int")


def learn_cues(labelled: DataFrame) -> DataFrame:
    """Learn cues from questions with a ``prompt`` and a requested ``status`` (null if none).

    Each decision list is trained without the questions in its ``held_out`` fold.
    """
    features = labelled.select(
        fold().alias("fold"), _prompt_ngrams().alias("phrases"), "status"
    )
    holdout_ids = F.array_remove(
        F.sequence(F.lit(NO_HOLDOUT), F.lit(FOLDS - 1)), F.col("fold")
    )
    occurrences = (
        materialize(features.groupBy(features.columns).count(), "wordings")
        .select(
            "*",
            F.xxhash64("phrases").alias("wording"),
            F.explode("phrases").alias("cue"),
        )
        .select(
            "wording",
            "cue",
            "status",
            "count",
            F.explode(holdout_ids).alias("held_out"),
        )
    )
    total = F.sum("n").over(Window.partitionBy("held_out", "cue"))
    rule = F.struct("held_out", "cue", "status").alias("rule")
    rules = (
        occurrences.groupBy("held_out", "cue", "status")
        .agg(F.sum("count").alias("n"))
        .withColumn("total", total)
        .filter("status IS NOT NULL AND 2 * n > total")
        .select(rule, F.expr(f"n / (total + {_SMOOTHING}) AS strength"))
    )
    sort_key = F.struct("strength", -F.length("rule.cue"), "rule")
    return (
        join_multiplied(
            occurrences.select(rule, "wording", "count"),
            materialize(rules, "rules"),
            "rule",
        )
        .groupBy("wording", "rule", "strength")
        .agg(F.sum("count").alias("count"))
        .groupBy("wording", "rule.held_out", "rule.status", "count")
        .agg(F.max(sort_key).alias("best"))
        .groupBy("best.rule", "best.strength")
        .agg(F.sum("count").alias("credits"))
        .filter(F.col("credits") >= _MIN_SUPPORT)
        .select("rule.*", "strength")
    )


def predict_statuses(
    prompts: DataFrame, cues: DataFrame, held_out: Column
) -> DataFrame:
    """Predict ``status`` for each prompt matching a cue in the ``held_out`` fold's model."""
    prompt_ngrams = prompts.withColumns(
        {"held_out": held_out, "cue": F.explode(_prompt_ngrams())}
    )
    join_key = F.struct("held_out", "cue").alias("listed")
    cues = cues.select(join_key, F.struct("strength", "status").alias("verdict"))
    return (
        join_multiplied(prompt_ngrams.select("prompt_id", join_key), cues, "listed")
        .groupBy("prompt_id")
        .agg(F.max("verdict")["status"].alias("status"))
    )


def _prompt_ngrams() -> Column:
    """Return a prompt's distinct unigrams and bigrams, excluding encrypted identifiers."""

    def add_bigrams(tokens: Column) -> Column:
        bigrams = F.transform(
            tokens, lambda word, i: F.concat(word, F.lit(" "), F.get(tokens, i + 1))
        )
        return F.array_union(tokens, F.array_compact(bigrams))

    return let(words(F.regexp_replace("prompt", TOKEN_PATTERN, " ")), add_bigrams)
