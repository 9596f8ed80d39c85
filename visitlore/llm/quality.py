"""Weakly supervised document quality filtering, using only built-in Spark functions.

Each rule is a labeling function that votes good or bad, or abstains. No ground truth is needed:
expectation-maximisation (EM) estimates each rule's per-class accuracy from the agreement between
rules (Dawid and Skene, 1979). Documents are filtered on their posterior probability of being good,
so a single unreliable rule cannot reject a document as it could if every rule had to pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlore.functions.binding import unique_column_name
from visitlore.llm.frames import null_to_empty, stage

# Fitting collects one count per vote pattern, and n rules produce up to 3 ** n patterns.
MAX_RULES = 12
GOOD, ABSTAIN, BAD = 1, 0, -1

_OTHER_SPACES = "\t\n\v\f\r"
# Matches any word other than letters with ordinary leading, inner and trailing punctuation.
_MALFORMED_WORD_PATTERN = (
    r"""\s(?![("'¿¡\p{Pi}]?\p{L}[\p{L}\p{M}'’-]*+[.,;:!?)"\p{Pf}]*+(?!\S))\S"""
)
# In most languages, words this short are function words such as articles and prepositions.
_SHORT_WORD_PATTERN = r"\s[\p{Ll}\p{Lo}\p{M}]{1,3}+(?=\s)"

# Prior distribution of a rule's votes on good documents. GOOD and BAD swap for bad documents.
_VOTE_PRIOR = {GOOD: 0.6, ABSTAIN: 0.3, BAD: 0.1}
# The prior's pseudo-count, as a fraction of the corpus size.
_PRIOR_WEIGHT = 0.01
_MAX_STEPS, _TOLERANCE = 200, 1e-9


class Rule(NamedTuple):
    """A labeling function of two SQL predicates on document signals. Abstains if neither holds."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("word_length", bad="word_chars NOT BETWEEN 3L * n_words AND 10L * n_words"),
    Rule("capitals", bad="n_capitals > 0.3 * word_chars"),
    Rule("duplicate_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.3 * n_words"),
    Rule(
        "letters",
        "n_non_letters > 0.3 * word_chars",
        good="n_non_letters < 0.1 * word_chars",
    ),
    Rule(
        "plain_words", "n_odd_words > 0.3 * n_words", good="n_odd_words < 0.1 * n_words"
    ),
    Rule(
        "function_words",
        "n_short_words < 0.06 * n_words",
        good="n_short_words > 0.15 * n_words",
    ),
    Rule(
        "sentence_ends",
        "n_ended_lines < 0.2 * n_lines",
        good="n_ended_lines > 0.8 * n_lines",
    ),
)


class LabelModel(NamedTuple):
    """The prior probability of a good document and each rule's vote distribution per class."""

    prior: float
    if_good: Sequence[Mapping[int, float]]
    if_bad: Sequence[Mapping[int, float]]

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        return [
            (self.prior * good[GOOD] + (1 - self.prior) * bad[BAD])
            / (1 - self.prior * good[ABSTAIN] - (1 - self.prior) * bad[ABSTAIN])
            for good, bad in zip(self.if_good, self.if_bad)
        ]

    def evidence(self) -> list[dict[int, float]]:
        """Return, per rule, each vote's contribution to the log-odds that a document is good.

        Weights are clamped to be non-positive for BAD votes and non-negative otherwise. This
        prevents label switching, and keeps a clean corpus from being split on an unrelated feature.
        """

        def vote_weight(vote: int, ratio: float) -> float:
            return (
                min(0.0, math.log(ratio)) if vote == BAD else max(0.0, math.log(ratio))
            )

        return [
            {vote: vote_weight(vote, good[vote] / bad[vote]) for vote in good}
            for good, bad in zip(self.if_good, self.if_bad)
        ]


def with_quality(
    docs: DataFrame,
    text: str = "text",
    columns: Sequence[str] = ("*",),
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return the selected columns of every row with its ``signals``, quality score and flags.

    ``quality`` is the posterior probability of being good. ``base_failed`` flags texts with too few
    words or too many repeated words, including null and empty texts. ``kept`` is true for the other
    rows whose quality is at least ``min_probability``. Existing columns with these names are
    overwritten. Duplicate rows all count towards the fit and get the same result. Empty input
    returns no rows. Each text is read once, in full; omit it from ``columns`` unless it is needed,
    because those columns are materialized.
    """
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"There must be from 1 to {MAX_RULES} rules")
    temp_col = unique_column_name(docs, "signals")
    features = stage(signals(docs, text, columns), "quality-signals")
    features = features.select("row.*", F.col("signals").alias(temp_col))
    fields = {
        field: F.col(temp_col)[field]
        for field in features.schema[temp_col].dataType.names
    }
    features = features.withColumns(fields).drop(temp_col)

    votes = [rule.vote() for rule in rules]
    pattern_counts = features.groupBy(F.array(votes)).count().collect()
    model = fit_label_model(
        {tuple(pattern): n for pattern, n in pattern_counts}, len(rules)
    )
    log_odds = F.lit(_logit(model.prior))
    for vote, weights in zip(votes, model.evidence()):
        log_odds += F.get(
            F.lit([weights[BAD], weights[ABSTAIN], weights[GOOD]]), vote - BAD
        )
    quality = 1 / (1 + F.exp(-log_odds))
    n_words = F.col("n_words")
    n_repeats = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeats > max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (quality >= min_probability)
    return features.withColumns(
        {"quality": quality, "base_failed": base_failed, "kept": is_kept}
    )


def filter_by_quality(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Return the input rows that ``with_quality`` marks as ``kept``, unchanged."""
    wrapped = docs.select(F.struct("*"), text).toDF("row", "text")
    return (
        with_quality(wrapped, columns=["row"], **options).filter("kept").select("row.*")
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit the label model with EM, given the document count for each vote pattern."""
    sorted_counts = sorted(pattern_counts.items())
    pseudo_count = _PRIOR_WEIGHT * max(1, sum(pattern_counts.values()))

    def estimate_vote_probs(
        label: int, weights: Sequence[float]
    ) -> list[dict[int, float]]:
        rule_counts = [
            {label * v: pseudo_count * p for v, p in _VOTE_PRIOR.items()}
            for _ in range(n_rules)
        ]
        for (votes, _), weight in zip(sorted_counts, weights):
            for counts, vote in zip(rule_counts, votes):
                counts[vote] += weight
        return [
            {vote: n / sum(counts.values()) for vote, n in counts.items()}
            for counts in rule_counts
        ]

    model = LabelModel(0.5, estimate_vote_probs(GOOD, []), estimate_vote_probs(BAD, []))
    posteriors = [0.0] * len(sorted_counts)
    for _ in range(_MAX_STEPS):
        evidence, prior_logit, prev_posteriors = (
            model.evidence(),
            _logit(model.prior),
            posteriors,
        )
        log_odds = (
            sum(map(dict.get, evidence, votes), prior_logit)
            for votes, _ in sorted_counts
        )
        posteriors = [1 / (1 + math.exp(-logit)) for logit in log_odds]
        if math.dist(prev_posteriors, posteriors) < _TOLERANCE:
            break
        n_good = [n * posterior for (_, n), posterior in zip(sorted_counts, posteriors)]
        n_bad = [
            n * (1 - posterior) for (_, n), posterior in zip(sorted_counts, posteriors)
        ]
        prior = (sum(n_good) + pseudo_count) / (
            sum(n_good) + sum(n_bad) + 2 * pseudo_count
        )
        model = LabelModel(
            prior, estimate_vote_probs(GOOD, n_good), estimate_vote_probs(BAD, n_bad)
        )
    return model


def signals(
    docs: DataFrame, text: str = "text", columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Return two structs per row: the selected columns (``row``) and rule inputs (``signals``).

    Words are delimited by ASCII whitespace. Blank lines are not counted.
    """
    df = docs.select(F.struct(*columns), null_to_empty(text)).toDF("row", "text")
    content = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        _OTHER_SPACES,
        content,
    )
    token_cols = {
        "words": F.array_remove(F.split(normalized, " "), ""),
        "lines": F.filter(F.split(content, "\n"), lambda line: line.rlike(r"\S")),
    }
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": _count_matches(content, "[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.size("repeated_places"),
        "n_lines": F.size(lines),
        "n_ended_lines": F.size(F.filter(lines, _is_sentence_end)),
        "n_capitals": _count_matches(content, r"\p{Lu}"),
        "n_non_letters": _count_matches(content, r"[^\p{L}\s\p{M}]"),
        "n_odd_words": _count_matches(
            F.concat(F.lit(" "), content), _MALFORMED_WORD_PATTERN
        ),
        "n_short_words": _count_matches(content, _SHORT_WORD_PATTERN),
    }
    counts = F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    return _with_repeated_positions(df.withColumns(token_cols)).select(
        "row", counts.alias("signals")
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _is_sentence_end(line: Column) -> Column:
    return F.right(F.rtrim(line, F.lit(" \t\r\"')”»")), F.lit(1)).isin(*".!?。！？؟।")


def _with_repeated_positions(df: DataFrame) -> DataFrame:
    """Add ``repeated_places``, the positions in ``words`` covered by a repeated trigram.

    Sorting makes equal trigrams adjacent, which avoids quadratic time on long texts. Trigrams are
    first sorted as longs, with the hash in the high bits and the position in the low bits. Only
    those that share a hash are then sorted as strings.
    """
    words = F.col("words")

    def encode_trigram(word: Column, pos: Column) -> Column:
        return (
            F.shiftleft(F.hash(word, words[pos + 1], words[pos + 2]).cast("long"), 32)
            + pos
        )

    def decode_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**32 - 1).cast("int")
        phrase = F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return F.struct(phrase.alias("phrase"), pos.alias("at"))

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    candidates = _filter_adjacent_duplicates(
        F.col("numbers"), lambda packed: F.shiftright(packed, 32)
    )
    starts = _filter_adjacent_duplicates(
        F.col("windows"), lambda trigram: trigram["phrase"]
    )["at"]
    positions = F.flatten(
        F.transform(starts, lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return (
        df.withColumn("numbers", F.sort_array(F.transform(first_words, encode_trigram)))
        .withColumn("windows", F.sort_array(F.transform(candidates, decode_trigram)))
        .withColumn("repeated_places", F.array_distinct(positions))
    )


def _filter_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that share a key with an adjacent element."""

    def is_duplicate(element: Column, i: Column) -> Column:
        return key(element).isin(
            key(F.get(sorted_array, i - 1)), key(F.get(sorted_array, i + 1))
        )

    return F.filter(sorted_array, is_duplicate)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
