"""Feature hashing weighted by inverse document frequency (IDF), so that rare words count more.

Every name and record number is a word, so the vocabulary grows with the collection. The weights are
therefore kept in a table, and texts are embedded by joining to it rather than by loading a model in
each task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlore.functions.text import words
from visitlore.functions.vectors import from_matrix, normalize_rows
from visitlore.operators.balance import join_multiplied, spread
from visitlore.schemas import EMBEDDING_DIM
from visitlore.sources.stored import StoredTable

_SCHEMA = "word string, n_documents bigint, weight double"


def fit_idf_weights(documents: DataFrame, text_col: str = "document") -> DataFrame:
    """Compute the IDF ``weight`` ln((N+1)/d) for each ``word`` found in d of N documents.

    Duplicate documents are counted separately.
    """
    doc_words = documents.select(
        F.explode(F.array_distinct(words(text_col))).alias("word")
    )
    doc_freqs = doc_words.groupBy("word").agg(F.count("*").alias("n_documents"))
    return doc_freqs.withColumn(
        "weight", F.log((documents.count() + 1) / F.col("n_documents"))
    )


@dataclass(frozen=True)
class TermWeightedEncoder:
    """A hashing encoder that multiplies each word's sign by its weight, or 0 if out of vocabulary.

    ``name`` includes a digest of the weights, so a collection rejects mismatched weights.
    """

    weights: DataFrame
    name: str
    width: int = EMBEDDING_DIM

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TermWeightedEncoder:
        weights = StoredTable(spark, path, _SCHEMA).required().read()
        [digest] = weights.agg(F.hex(F.bit_xor(F.xxhash64("word", "weight")))).first()
        return cls(weights, f"term-weighted-{digest}")

    def with_embedding(self, df: DataFrame, key: str, text_col: str) -> DataFrame:
        """Add the ``embedding`` of ``text_col``, or null for null text. ``key`` must be unique."""
        width = self.width
        hashed_weights = self.weights.selectExpr(
            "word",
            f"bigint(conv(left(md5(word), 8), 16, 10)) % {width} AS position",
            "if(int(conv(substr(md5(word), 9, 1), 16, 10)) % 2 = 0, weight, -weight) AS value",
        )
        tokens = spread(df.select(key, text_col), key).select(
            key, F.explode(words(text_col))
        )
        terms = (
            join_multiplied(tokens.toDF(key, "word"), hashed_weights, "word")
            .groupBy(key)
            .agg(
                F.sort_array(F.collect_list(F.struct("position", "value"))).alias(
                    "_terms"
                )
            )
        )

        # Sum the terms in sorted order so that identical texts get identical vectors.
        @F.arrow_udf("array<float>")
        def vectorize_terms(term_lists: pa.Array) -> pa.Array:
            positions, values = (
                field.to_numpy() for field in term_lists.flatten().flatten()
            )
            flat_indices = (
                pc.list_parent_indices(term_lists).to_numpy() * width + positions
            )
            sums = np.bincount(flat_indices, values, len(term_lists) * width).astype(
                float, copy=False
            )
            return from_matrix(
                normalize_rows(sums.reshape(-1, width)).astype(np.float32)
            )

        embedding = F.when(F.isnotnull(text_col), vectorize_terms("_terms"))
        joined = df.drop("embedding").join(terms.hint("merge"), key, "left")
        return joined.withColumn("embedding", embedding).drop("_terms")
