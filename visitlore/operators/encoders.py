"""Text encoders and the column functions that apply them in Arrow batches.

An encoder is a lightweight specification that is serialized to executors and loaded once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlore.functions.text import WORD_CHARACTERS
from visitlore.functions.vectors import from_matrix, iter_batch_slices, normalize_rows
from visitlore.schemas import EMBEDDING_DIM

EncodeFn = Callable[[pa.Array], np.ndarray]

# Limit the batch size, since encoding uses many times more memory than the input texts.
_TEXTS_PER_BATCH = 2_048


class Encoder(Protocol):
    """Text encoder interface. Encoders with the same ``name`` must produce the same vectors.

    An encoder whose vectors are scaled word counts may set ``counts_words`` for faster search.
    """

    name: str
    width: int

    def load(self) -> EncodeFn:
        """Return a function that encodes a batch of non-null texts into one vector per text."""


@dataclass(frozen=True)
class HashingEncoder:
    """Signed feature hashing of words (Weinberger et al., 2009), with L2 normalization.

    It needs no model weights, so search works offline, but it is purely lexical: similarity depends
    only on shared words.
    """

    width: int = EMBEDDING_DIM
    name = "hashing"
    counts_words = True

    def load(self) -> EncodeFn:
        return self.encode

    def encode(self, texts: pa.Array) -> np.ndarray:
        row_idx, hashes, signs = hash_words(texts)
        flat_idx = row_idx * self.width + hashes % np.uint32(self.width)
        counts = np.bincount(flat_idx, signs, len(texts) * self.width).astype(
            float, copy=False
        )
        return normalize_rows(counts.reshape(len(texts), self.width))


DEFAULT_ENCODER = HashingEncoder()


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, 32-bit hash and sign (1 or -1) of every word in the texts.

    The hash is the first 32 bits of the word's MD5, and the sign comes from its 36th bit. Empty
    tokens have a sign of 0. Rendered records are highly repetitive, so each distinct
    whitespace-delimited chunk is lower-cased and split once, and each distinct word is hashed once.
    """
    chunks = pc.ascii_split_whitespace(texts)
    chunk_codes = chunks.flatten().dictionary_encode()
    lowered = pa.array(
        list(map(str.lower, chunk_codes.dictionary.to_numpy(False))), pa.string()
    )
    chunk_words = pc.split_pattern_regex(lowered, f"[^{WORD_CHARACTERS}]+")
    word_codes = chunk_words.flatten().dictionary_encode()

    vocabulary = word_codes.dictionary.cast(pa.binary())
    md5 = partial(hashlib.md5, usedforsecurity=False)
    digests = [md5(word).digest() for word in vocabulary.to_numpy(False)]
    digest_ints = (
        np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.uint32)
    )
    signs = 1 - 2 * (digest_ints[:, 1] >> 28 & 1).astype(np.float32)
    signs[pc.binary_length(vocabulary).to_numpy() == 0] = 0

    occurrences = pa.ListArray.from_arrays(chunk_words.offsets, word_codes.indices)
    occurrences = occurrences.take(chunk_codes.indices)
    word_ids = occurrences.flatten().to_numpy()
    row_idx = np.repeat(np.arange(len(texts)), chunks.value_lengths())
    return (
        np.repeat(row_idx, occurrences.value_lengths()),
        digest_ints[word_ids, 0],
        signs[word_ids],
    )


def embed(text: Column | str, encoder: Encoder = DEFAULT_ENCODER) -> Column:
    """Return the embedding of a text column, or null where the text is null."""

    @F.arrow_udf("array<float>")
    def embedding(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder.load()
        for texts in iter_batch_slices(batches, _TEXTS_PER_BATCH):
            valid_texts = texts.drop_null()
            vectors = (
                encode(valid_texts)
                if len(valid_texts)
                else np.empty((0, encoder.width))
            )
            if vectors.shape != (len(valid_texts), encoder.width):
                raise ValueError(
                    f"Expected vectors of width {encoder.width}, got {vectors.shape}"
                )
            yield from_matrix(
                vectors.astype(np.float32, copy=False), np.asarray(texts.is_valid())
            )

    return embedding(text)


def embed_fields(
    weights: Mapping[str, float], encoder: Encoder = DEFAULT_ENCODER, decimals: int = 6
) -> Column:
    """Return a struct of ``n_fields`` and ``embedding``, the weighted sum of the columns' vectors.

    Each text column is embedded separately, so long values do not outweigh short ones. The sum is
    L2-normalized, and ``n_fields`` counts the columns that contributed to it.
    """
    field_weights = list(weights.values())

    @F.arrow_udf("struct<n_fields: int, embedding: array<double>>")
    def embed_weighted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder.load()
        for batch in batches:
            weighted_sum = np.zeros((len(batch), encoder.width))
            n_fields = np.zeros(len(batch), dtype=np.int32)
            for weight, texts in zip(field_weights, batch.flatten(), strict=True):
                if texts.null_count < len(texts):
                    is_valid = np.asarray(texts.is_valid())
                    vectors = encode(texts.drop_null())
                    weighted_sum[is_valid] += weight * vectors
                    n_fields[is_valid] += vectors.any(axis=1)
            embedding = from_matrix(normalize_rows(weighted_sum).round(decimals))
            yield pa.StructArray.from_arrays(
                [n_fields, embedding], ["n_fields", "embedding"]
            )

    return embed_weighted(
        F.struct(*(F.col(name).alias(f"f{i}") for i, name in enumerate(weights)))
    )
