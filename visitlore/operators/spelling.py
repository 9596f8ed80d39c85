"""Fuzzy matching of known names in free text, implemented as an edit-distance join.

Two strings within n edits of each other become equal after deleting at most n characters from each,
and so do their prefixes of any fixed length. Candidates are therefore generated by equi-joins on
these deletion neighbourhoods: first on a short prefix starting at each word, which gives a name's
possible start positions and lengths, and then on a longer prefix. Candidates are verified with the
exact Levenshtein distance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlore.functions.text import words
from visitlore.operators.balance import join_multiplied, spread
from visitlore.operators.keywords import build_vocabulary
from visitlore.sources.workspace import materialize

# Minimum phrase length, in code points, to match with zero, one and two edits.
MIN_PHRASE_LENGTHS = (1, 6, 12)

# Longer prefixes would distinguish few additional names, and neighbourhoods grow quadratically.
_COMPARED_CHARACTERS = 28


def find_fuzzy_mentions(
    texts: DataFrame,
    key: str,
    text_col: str,
    phrases: DataFrame,
    min_lengths: Sequence[int] = MIN_PHRASE_LENGTHS,
) -> DataFrame:
    """Find every word span that is within the allowed edit distance of a ``phrase``.

    The result has the text's key, the phrase, the edit ``distance``, and the span's ``first`` and
    ``last`` word positions. No match is missed, regardless of text or phrase length.
    """
    if any(length <= edits for edits, length in enumerate(min_lengths)):
        raise ValueError("A phrase must be longer than the number of its edits")
    allowed_edits = (
        F.size(F.filter(F.lit(list(min_lengths)), lambda n: n <= F.length("phrase")))
        - 1
    )
    vocabulary = (
        phrases.select("phrase")
        .distinct()
        .withColumn("edits", allowed_edits)
        .filter("edits >= 0")
    )
    vocabulary = materialize(vocabulary, "phrases")
    spans = materialize(
        _candidate_spans(texts, key, text_col, vocabulary, min_lengths), "spans"
    )

    def prefix_expr(column: str) -> str:
        return f"left({column}, {_COMPARED_CHARACTERS})"

    span_prefixes = spans.selectExpr(
        "span", f"{prefix_expr('span')} AS said"
    ).distinct()
    phrase_prefixes = vocabulary.selectExpr("*", f"{prefix_expr('phrase')} AS named")
    max_edits = len(min_lengths) - 1
    distinct_prefixes = span_prefixes.select(
        "said", F.lit(max_edits).alias("edits")
    ).distinct()
    span_variants = _with_deletion_variants(distinct_prefixes, "said", max_edits).drop(
        "edits"
    )
    phrase_variants = _with_deletion_variants(
        phrase_prefixes.select("named", "edits").distinct(), "named", max_edits
    )
    variant_matches = join_multiplied(
        span_variants, materialize(phrase_variants, "variants"), "variant"
    )
    prefix_pairs = materialize(
        variant_matches.select("said", "named").distinct(), "heads"
    )
    matches = (
        join_multiplied(
            join_multiplied(prefix_pairs, span_prefixes, "said"),
            phrase_prefixes,
            "named",
        )
        .withColumn("distance", F.levenshtein("span", "phrase", max_edits))
        .filter("distance BETWEEN 0 AND edits")
    )
    matches = materialize(matches.select("span", "phrase", "distance"), "close")
    return join_multiplied(spans, matches, "span").drop("span")


def misspelt_matches(prompts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the distinct stored study and template names that fuzzy-match each prompt.

    ``is_closest`` is true if at least one of the name's mentions does not overlap a lower-distance
    mention of another name in the same field.
    """
    vocabulary = build_vocabulary(entries)
    mentions = join_multiplied(
        find_fuzzy_mentions(prompts, "prompt_id", "prompt", vocabulary),
        vocabulary,
        "phrase",
    )
    closer_window = Window.partitionBy("prompt_id", "field", "word").orderBy("distance")
    closer_window = closer_window.rangeBetween(Window.unboundedPreceding, -1)
    equals_min, equals_max = (
        F.coalesce(agg_fn("field_value").over(closer_window), "field_value")
        == F.col("field_value")
        for agg_fn in (F.min, F.max)
    )
    match_keys = ["prompt_id", "field", "field_value"]
    return (
        mentions.repartition("prompt_id", "field")
        .withColumn("word", F.explode(F.sequence("first", "last")))
        .withColumn("is_unbeaten", equals_min & equals_max)
        .groupBy(*match_keys, "first", "last", "distance")
        .agg(F.bool_and("is_unbeaten").alias("is_unbeaten"))
        .groupBy(match_keys)
        .agg(
            F.min("distance").alias("distance"),
            F.bool_or("is_unbeaten").alias("is_closest"),
        )
    )


def _candidate_spans(
    texts: DataFrame,
    key: str,
    text_col: str,
    vocabulary: DataFrame,
    min_lengths: Sequence[int],
) -> DataFrame:
    """Return the word spans whose prefix and length approximately match some phrase."""
    # For each edit count, the length of the shortest span that can match a phrase.
    prefix_lengths = [length - edits for edits, length in enumerate(min_lengths)]

    def with_prefix_variants(df: DataFrame, column: str) -> DataFrame:
        prefixes = df.withColumn(
            "cut", F.left(column, F.lit(prefix_lengths)[F.col("edits")])
        )
        variants = _with_deletion_variants(prefixes, "cut", len(min_lengths) - 1)
        return variants.withColumn("variant", F.xxhash64("variant", "edits"))

    lengths = F.expr("sequence(length(phrase) - edits, length(phrase) + edits)")
    phrase_variants = with_prefix_variants(vocabulary, "phrase").select(
        "variant", F.explode(lengths).alias("length")
    )
    phrase_variants = phrase_variants.groupBy("variant").agg(
        F.collect_set("length").alias("lengths")
    )

    tokenized = materialize(
        spread(texts, key).select(key, words(text_col).alias("words")), "words"
    )
    prefix_expr = f"left(array_join(slice(words, at + 1, {max(prefix_lengths)}), ' '), {max(prefix_lengths)})"
    token_expr = f"(word, at) -> struct(at AS at, length(word) AS size, {prefix_expr} AS opening)"
    end_offset = (
        F.sum(F.col("size") + 1).over(Window.partitionBy(key).orderBy("at")) - 1
    )
    tokens = tokenized.selectExpr(key, f"inline(transform(words, {token_expr}))")
    tokens = materialize(tokens.withColumn("stop", end_offset), "placed-words")

    edit_counts = F.explode(F.lit(list(range(len(min_lengths))))).alias("edits")
    text_variants = with_prefix_variants(
        tokens.select("opening").distinct().select("*", edit_counts), "opening"
    )
    candidates = join_multiplied(
        text_variants, materialize(phrase_variants, "openings"), "variant"
    )
    candidates = candidates.select(
        "opening", F.explode("lengths").alias("length")
    ).distinct()
    span_starts = join_multiplied(tokens, materialize(candidates, "hopeful"), "opening")
    span_bounds = span_starts.selectExpr(
        key, "at AS first", "stop - size + length AS stop"
    ).join(tokens.selectExpr(key, "at AS last", "stop").hint("merge"), [key, "stop"])
    span_expr = "array_join(slice(words, first + 1, last - first + 1), ' ') AS span"
    return (
        tokenized.hint("merge")
        .join(span_bounds, key)
        .selectExpr(key, "first", "last", span_expr)
    )


def _with_deletion_variants(df: DataFrame, text_col: str, max_edits: int) -> DataFrame:
    """Emit a row with a hashed ``variant`` for each way to delete up to ``edits`` characters."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = df.repartition(n_partitions, text_col).withColumns(
        {"_left": F.col(text_col), "_at": F.lit(1)}
    )
    for n_deleted in range(max_edits):
        # Deleting past the end of the string is a no-op.
        end = "length(_left) + 1"
        positions = F.expr(f"sequence(if(edits > {n_deleted}, _at, {end}), {end})")
        after_deletion = F.expr("left(_left, _at - 1) || substr(_left, _at + 1)")
        variants = variants.withColumn("_at", F.explode(positions)).withColumn(
            "_left", after_deletion
        )
    return variants.select(*df.columns, F.xxhash64("_left").alias("variant"))
