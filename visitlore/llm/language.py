"""Language identification with bit-sliced Bloom filters.

Each language has a Bloom filter of its typical byte n-grams. All filters share their hash
functions and are stored side by side, one bit per language in every slot, so three probes find
all the languages that contain an n-gram. The predicted language is the one that matches the most
n-grams in a text, after correcting each count for its filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlore.functions.binding import unique_column_name, with_column_evaluated_once
from visitlore.llm.arrays import (
    SLICE_BYTES,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    slice_bounds,
)
from visitlore.llm.frames import stage
from visitlore.sources.workspace import short_lived_results

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Larger blocks produce fewer partial counts to shuffle.
_COUNT_BLOCK_BYTES = 1 << 19
_PROBE_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64
)
# Non-letter ASCII bytes are only word separators, so map them to spaces.
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8
)
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int64
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language, ordered from most to least common language.

    ``masks[i, slot]`` holds the bits of languages 8i to 8i + 7.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language and score for each text."""
        hits = np.zeros((len(texts), 8 * len(self.masks)))
        totals = np.zeros((len(texts), 1))
        for rows, ngrams in _iter_ngrams(texts, self.orders):
            slots = _slots(ngrams, self.masks.shape[1])
            for group, masks in enumerate(self.masks):
                matches = np.bitwise_and.reduce(masks.take(slots))
                counts = np.bincount(
                    rows << 8 | matches, minlength=len(texts) << 8
                ).reshape(-1, 256)
                hits[:, 8 * group : 8 * group + 8] += counts @ _BITS_OF_BYTE
            totals[:, 0] += np.diff(np.searchsorted(rows, np.arange(len(texts) + 1)))

        rates = self.false_positive_rates
        match_ratios = (hits[:, : len(rates)] / np.maximum(totals, 1) - rates) / (
            1 - rates
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        predicted = pa.array(self.languages).take(match_ratios.argmax(axis=1))
        score = match_ratios.max(axis=1).clip(0, 1)
        columns = [
            pc.if_else(has_letter, predicted, UNDETERMINED),
            pc.if_else(has_letter, score, 0.0),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_language_filters(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    texts_per_language: int = 10_000,
    orders: Sequence[int] = (3, 4, 5),
    min_frequency: float = 2e-6,
    min_frequency_ratio: float = 0.2,
    slot_bits: int = 20,
) -> LanguageFilters:
    """Fit one Bloom filter per language on the rows with a non-null text and label.

    Each language is trained on a hash-based sample of its distinct texts, with an expected size of
    at most ``texts_per_language``. Duplicates count once, including in the sampling rate. Each
    filter has ``2 ** slot_bits`` slots and holds the n-grams with a relative frequency of at least
    ``min_frequency``. N-grams less than ``min_frequency_ratio`` times as frequent as in another
    language, such as those from quoted passages, are excluded. So are n-grams found in only one of
    a language's texts, so that a mislabelled text cannot reinforce its own label.
    """
    if not 1 <= min(orders) <= max(orders) <= 7:
        raise ValueError("An n-gram must hold from 1 to 7 bytes")
    labelled = (
        docs.select(F.col(label_column).cast("string"), text_column)
        .toDF("lang", "text")
        .dropna()
    )
    text_counts = labelled.groupBy("lang").agg(
        F.count_distinct(F.xxhash64("text")).alias("texts")
    )
    text_counts = dict(
        text_counts.orderBy(F.desc("texts"), "lang").take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {label_column} holds more than {MAX_LANGUAGES} languages"
        )

    def build_bitmap(profile: pa.Table) -> pa.Table:
        bits = np.zeros(1 << slot_bits, bool)
        bits[_slots(profile["gram"].to_numpy(), len(bits))] = True
        return pa.table(
            {"lang": profile["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    bitmaps = {}
    if text_counts:
        n_texts = F.map_from_arrays(
            F.lit(list(text_counts)), F.lit(list(text_counts.values()))
        )[F.col("lang")]
        sample = labelled.filter(
            F.pmod(F.xxhash64("text"), n_texts) < texts_per_language
        ).distinct()
        with short_lived_results(docs.sparkSession):
            profiles = _build_profiles(
                sample, tuple(orders), min_frequency, min_frequency_ratio
            ).groupBy("lang")
            bitmaps = dict(
                profiles.applyInArrow(
                    build_bitmap, "lang string, bits binary"
                ).collect()
            )

    languages = tuple(language for language in text_counts if language in bitmaps)
    masks = np.zeros(((len(languages) + 7) // 8, 1 << slot_bits), np.uint8)
    fill_ratios = []
    for index, language in enumerate(languages):
        bits = np.unpackbits(np.frombuffer(bitmaps[language], np.uint8))
        masks[index // 8] |= bits << 7 - index % 8
        fill_ratios.append(bits.sum() / (len(bits) + 1))
    rates = np.array(fill_ratios) ** len(_PROBE_MULTIPLIERS)
    return LanguageFilters(languages, tuple(orders), masks, rates)


def with_language(
    docs: DataFrame, filters: LanguageFilters, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, replacing any existing columns with those names.

    The score is the fraction of the text's n-grams that match the language, corrected for false
    positives, from 0 to 1. Ties go to the language with more distinct texts, then to the first by
    name. Null texts and texts without letters get ``und`` with score 0, as do all texts if no
    language was learned. Long texts are processed in blocks without truncation. Duplicate rows get
    the same prediction, and empty input returns no rows.
    """
    if not filters.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    temp_column = unique_column_name(docs, "prediction")
    prediction = map_texts(
        filters.predict, text_column, "struct<lang_pred: string, score: double>"
    )
    fields = {field: F.col(temp_column)[field] for field in ("lang_pred", "score")}
    return (
        with_column_evaluated_once(docs, temp_column, prediction)
        .withColumns(fields)
        .drop(temp_column)
    )


def filter_identified(
    docs: DataFrame,
    filters: LanguageFilters,
    text_column: str = "text",
    min_score: float = 0.3,
) -> DataFrame:
    """Return, unchanged, the rows that match a learned language with at least ``min_score``.

    If no language was learned, texts cannot be scored and only those without letters are dropped.
    """
    if not filters.languages:
        return docs.filter(F.col(text_column).rlike(r"\p{L}"))
    scored = with_language(
        docs.select(F.struct("*"), text_column).toDF("row", "text"), filters
    )
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return scored.filter(is_identified).select("row.*")


def _build_profiles(
    sample: DataFrame,
    orders: tuple[int, ...],
    min_frequency: float,
    min_frequency_ratio: float,
) -> DataFrame:
    """Select the n-grams for each language's filter, at most 1 / ``min_frequency`` per language."""
    schema = "lang string, gram long, n long, texts long"
    partial_counts = sample.mapInArrow(
        partial(_count_ngrams, orders=orders), schema
    ).groupBy("lang", "gram")
    counts = stage(
        partial_counts.agg(*(F.sum(c).alias(c) for c in ("n", "texts"))), "ngram-counts"
    )
    # Small enough to broadcast: one row per language, up to MAX_LANGUAGES.
    totals = counts.groupBy("lang").agg(
        F.sum("n").alias("total"), F.max("texts").alias("most")
    )
    return (
        counts.join(F.broadcast(totals), "lang")
        .filter("texts > 1 OR most = 1")
        .withColumn("frequency", F.col("n") / F.col("total"))
        .filter(F.col("frequency") >= min_frequency)
        .withColumn("highest", F.max("frequency").over(Window.partitionBy("gram")))
        .filter(F.col("frequency") >= min_frequency_ratio * F.col("highest"))
        .select("lang", "gram")
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language, with document frequency (``texts``) capped at 2."""
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in slice_bounds(texts, _COUNT_BLOCK_BYTES):
                for rows, ngrams in _iter_ngrams(
                    texts[row_slice], orders, _COUNT_BLOCK_BYTES
                ):
                    stats = pa.table({"gram": ngrams, "row": rows}).group_by(
                        "gram", False
                    )
                    stats = stats.aggregate(
                        [("row", "count"), ("row", "min"), ("row", "max")]
                    )
                    n_texts = pc.if_else(
                        pc.equal(stats["row_min"], stats["row_max"]), 1, 2
                    )
                    columns = (
                        pa.repeat(language, len(stats)),
                        stats["gram"],
                        stats["row_count"],
                    )
                    counts = pa.table(
                        [*columns, n_texts], ["lang", "gram", "n", "texts"]
                    )
                    yield from counts.to_batches()


def _iter_ngrams(
    texts: pa.Array, orders: tuple[int, ...], block_bytes: int = SLICE_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of (row indices, integer-packed n-grams) from lower-cased, single-spaced text."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = np.insert(
        _BYTE_NORMALIZATION_TABLE.take(data), offsets.repeat(2)[1:-1], 0x20
    )
    starts = offsets[:-1] + 2 * np.arange(len(texts))
    keep = (data != 0x20) | (np.roll(data, 1) != 0x20)
    keep[starts] = True
    data = data[keep]
    offsets = lengths_to_offsets(np.add.reduceat(keep, starts, dtype=np.int32))

    for start in range(0, len(data), block_bytes):
        block = data[start : start + block_bytes + max(orders) - 1].astype(np.int64)
        rows = np.arange(len(texts)).repeat(
            np.diff(offsets.clip(start, start + len(block)))
        )
        ngrams = block
        for order in range(1, min(max(orders), len(block)) + 1):
            if order > 1:
                ngrams = ngrams[:-1] << 8 | block[order - 1 :]
            if order in orders:
                n = min(block_bytes, len(ngrams))
                in_same_row = rows[:n] == rows[order - 1 : order - 1 + n]
                yield rows[:n][in_same_row], ngrams[:n][in_same_row]


def _slots(ngrams: np.ndarray, n_slots: int) -> np.ndarray:
    """Hash n-grams to Bloom filter slot indices, returning one row per probe."""
    slots = _PROBE_MULTIPLIERS[:, None] * ngrams.view(np.uint64)
    slots >>= 65 - n_slots.bit_length()
    return slots.view(np.int64)
