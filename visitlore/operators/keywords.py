"""Match known keywords, such as study and visit template names, in free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlore.functions.binding import with_column_evaluated_once
from visitlore.functions.text import words
from visitlore.operators.balance import join_multiplied, measured, spread

KEYWORD_FIELDS = ("study_name", "visit_template")


def phrase(text: Column | str) -> Column:
    """Normalize text to space-separated words so that matching ignores case and punctuation."""
    return F.array_join(words(text), " ")


def build_vocabulary(
    entries: DataFrame, fields: Sequence[str] = KEYWORD_FIELDS
) -> DataFrame:
    """Return the entries' distinct ``field`` and ``field_value`` pairs with their ``phrase``."""
    values = entries.select("metadata.*").unpivot(
        [], list(fields), "field", "field_value"
    )
    normalized = with_column_evaluated_once(
        values.distinct(), "phrase", phrase("field_value")
    )
    return measured(normalized.filter("phrase != ''"))


def mentions(
    texts: DataFrame, key: Sequence[str], text: str, vocab: DataFrame
) -> DataFrame:
    """Find every occurrence of a vocabulary ``phrase`` as consecutive words in a text.

    The result has the text's key, the columns of ``vocab``, and the ``start`` and ``length`` of
    the span in words. An n-gram is looked up only if its first word and length match those of some
    phrase. Texts and phrases of any length are therefore matched with equi-joins rather than a
    cross join.
    """
    tokenized = spread(texts, key[0]).select(*key, words(text).alias("words"))
    prefixes = vocab.selectExpr(
        "substring_index(phrase, ' ', 1) AS word", "size(split(phrase, ' ')) AS length"
    ).distinct()
    tokens = tokenized.select(*key, F.posexplode("words").alias("start", "word"))
    candidate_spans = join_multiplied(tokens, prefixes, "word").drop("word")
    ngrams = (
        tokenized.hint("merge")
        .join(candidate_spans, list(key))
        .filter("start + length <= size(words)")
        .withColumn(
            "phrase", F.expr("array_join(slice(words, start + 1, length), ' ')")
        )
    )
    return join_multiplied(ngrams.drop("words"), vocab, "phrase")


def keyword_matches(prompts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the distinct stored study and template names mentioned in each prompt."""
    vocab = build_vocabulary(entries)
    join_key = F.struct("field", "phrase").alias("name")
    mentioned = mentioned_phrases(prompts, vocab).select("prompt_id", join_key)
    field_values = vocab.select(join_key, "field", "field_value")
    return join_multiplied(mentioned, field_values, "name").drop("name")


def mentioned_phrases(prompts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Return the prompts' mentions as distinct ``prompt_id``, ``field`` and ``phrase`` rows."""
    matches = mentions(
        prompts, ["prompt_id"], "prompt", vocab.select("field", "phrase").distinct()
    )
    return matches.select("prompt_id", "field", "phrase").distinct()
