"""Near-duplicate detection with SimHash (Charikar, 2002) and a grid-based similarity join.

Each fingerprint is split into segments, whose popcounts are the coordinates of its grid cell.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two cells is a lower
bound on the Hamming distance. Only fingerprints in nearby cells are compared bit by bit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlore.llm.arrays import SLICE_BYTES, map_texts
from visitlore.llm.components import connected_components
from visitlore.llm.frames import (
    null_to_empty,
    get_shuffle_partitions,
    stage,
    stage_final_result,
)
from visitlore.operators.balance import join_with_skew_handling

_SEED = 42
_SPACE = re.compile(rb"\s")


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the full text's 64-bit fingerprint: the bitwise majority of its XXH64 shingle hashes.

    Words are delimited by ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Null, empty and blank texts have fingerprint 0.
    """
    return map_texts(partial(_compute_fingerprints, width=shingle_words), text, "long")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. Rows with a null id are connected as usual, but
    ``component_id`` is null only if every id in the component is. Null, empty and blank texts share
    fingerprint 0. Duplicate rows are preserved, empty input returns no rows, and other columns are
    ignored.
    """

    def build_groups() -> DataFrame:
        fingerprints = stage(
            _fingerprint_documents(docs, id_column, text, shingle_words), "fingerprints"
        )
        members = stage(_assign_components(fingerprints, max_distance), "members")
        labels = join_with_skew_handling(
            members, "fingerprint", {"root": _component_representatives(members)}
        )
        labels = labels.selectExpr("fingerprint", "leader.id AS component_id")
        labeled_docs = join_with_skew_handling(
            fingerprints, "doc", {"fingerprint": labels}
        )
        return labeled_docs.selectExpr(
            "doc.id AS doc_id", "fingerprint", "component_id"
        )

    return stage_final_result(docs.sparkSession, build_groups, "groups")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep exactly one unchanged row, with the smallest id, per ``near_duplicate_groups`` group.

    Only the keys of documents with rows to drop are joined back to the texts. Sorting is limited to
    representatives that appear in multiple rows, where the other columns break the tie.
    """

    def find_duplicate_keys() -> DataFrame:
        fingerprints = stage(
            _fingerprint_documents(docs, id_column, text, shingle_words), "fingerprints"
        )
        representatives = _component_representatives(
            _assign_components(fingerprints, max_distance)
        ).selectExpr("leader AS doc", "root")
        return (
            fingerprints.groupBy("doc")
            .count()
            .join(representatives, "doc", "left")
            .filter("root IS NULL OR count > 1")
            .selectExpr("doc", "root IS NOT NULL AS leads")
        )

    duplicate_keys = stage_final_result(
        docs.sparkSession, find_duplicate_keys, "contested"
    )
    keyed_docs = docs.select(
        _document_key(id_column, text).alias("doc"), F.struct("*").alias("row")
    )
    deduped = join_with_skew_handling(
        keyed_docs, "doc", {"doc": duplicate_keys.select("doc")}, "left_anti"
    )
    if not (tied_keys := duplicate_keys.filter("leads").select("doc")).isEmpty():
        tiebreak_window = Window.partitionBy("doc").orderBy(
            F.to_json(F.col("row").dropFields(text))
        )
        tied_rows = join_with_skew_handling(
            keyed_docs, "doc", {"doc": tied_keys}, "left_semi"
        )
        ranked = tied_rows.withColumn("copy", F.row_number().over(tiebreak_window))
        deduped = deduped.union(ranked.filter("copy = 1").drop("copy"))
    return deduped.select("row.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2, segment_bits: int = 2
) -> DataFrame:
    """Return each fingerprint pair ``a < b`` within Hamming distance ``max_distance`` exactly once.

    The input must be a single column of distinct fingerprints. Each side expands to the grid cells
    within half the distance, which turns the range join into an equi-join on the cell. Narrower
    segments give a finer grid, with more neighbors per cell but fewer false candidates: two random
    fingerprints share a cell with probability 2 ** -45 for 2-bit segments and 2 ** -30 for 4-bit.
    """
    if segment_bits not in (2, 4, 8, 16):
        raise ValueError("A segment must hold 2, 4, 8 or 16 bits")
    points = fingerprints.toDF("point").withColumn(
        "cell", _grid_cell(F.col("point"), segment_bits)
    )
    left_radius = (max_distance + 1) // 2
    right_radius = max_distance // 2
    left = _expand_to_neighbor_cells(points, left_radius, segment_bits).toDF(
        "a", "cell"
    )
    right = _expand_to_neighbor_cells(points, right_radius, segment_bits).toDF(
        "b", "cell"
    )

    # A pair can match in several cells. Keep the one reached by flipping a's lowest differing bits.
    diff_bits = F.col("a").bitwiseXOR(F.col("b"))
    unflipped = diff_bits
    for _ in range(left_radius):
        unflipped = unflipped.bitwiseAND(
            F.coalesce(F.try_subtract(unflipped, F.lit(1)), F.lit(0))
        )
    canonical_cell = _grid_cell(F.col("b").bitwiseXOR(unflipped), segment_bits)
    is_match = (F.col("a") < F.col("b")) & (F.bit_count(diff_bits) <= max_distance)
    candidates = left.join(right.hint("merge"), "cell")
    return candidates.filter(
        is_match & (F.col("cell").bitwiseXOR(canonical_cell) == 0)
    ).select("a", "b")


def _grid_cell(fingerprint: Column, segment_bits: int) -> Column:
    """Compute a fingerprint's grid cell by replacing each segment with its popcount."""
    lsb_mask = sum(1 << shift for shift in range(0, 64 - segment_bits, segment_bits))
    lower_counts = sum(
        F.shiftright(fingerprint, i).bitwiseAND(lsb_mask) for i in range(segment_bits)
    )
    # Count the top segment separately, since its sum could overflow into the sign bit.
    top_count = F.bit_count(F.shiftrightunsigned(fingerprint, 64 - segment_bits)).cast(
        "long"
    )
    return lower_counts.bitwiseOR(F.shiftleft(top_count, 64 - segment_bits))


def _expand_to_neighbor_cells(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Expand each point to one row per cell within Manhattan distance ``radius`` of its own."""
    moves = [
        (0, 0),
        *((shift, step) for shift in range(0, 64, segment_bits) for step in (-1, 1)),
    ]
    moves = ", ".join(
        f"struct({shift} AS shift, {step} AS step)" for shift, step in moves
    )
    for hop in range(radius):
        points = (
            points.selectExpr("*", f"inline(array({moves}))")
            .selectExpr(
                "*", f"shiftrightunsigned(cell, shift) & {2**segment_bits - 1} AS bits"
            )
            .filter(f"bits + step BETWEEN 0 AND {segment_bits}")
            .selectExpr(
                "point", "cell ^ shiftleft(bits ^ (bits + step), shift) AS cell"
            )
        )
        points = points.distinct() if hop else points
    return points


def _document_key(id_column: str, text: str) -> Column:
    """Build a document key that sorts by id, nulls last, with the text hash as a tiebreaker."""
    text_hash = F.xxhash64(null_to_empty(text)).alias("tie")
    return F.struct(
        F.isnull(id_column).alias("no_id"), F.col(id_column).alias("id"), text_hash
    )


def _fingerprint_documents(
    docs: DataFrame, id_column: str, text: str, shingle_words: int
) -> DataFrame:
    fingerprints = docs.select(
        _document_key(id_column, text), simhash(text, shingle_words)
    )
    return fingerprints.toDF("doc", "fingerprint")


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document and component ``root``.

    Fingerprints are deduplicated before any pairs are generated.
    """
    nodes = stage(
        fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("first")), "nodes"
    )
    points = nodes.select("fingerprint").repartition(
        get_shuffle_partitions(nodes), "fingerprint"
    )
    roots = connected_components(find_near_duplicate_pairs(points, max_distance)).toDF(
        "fingerprint", "root"
    )
    members = nodes.join(roots, "fingerprint", "left")
    return members.withColumn("root", F.coalesce("root", "fingerprint"))


def _component_representatives(members: DataFrame) -> DataFrame:
    return members.groupBy("root").agg(F.min("first").alias("leader"))


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ):
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        for shingles in _shingle_blocks(text, width):
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
            )
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            bit_counts += bits.sum(axis=0, dtype=np.int32)
            n_shingles += len(hashes)
        majority_bits[row] = 2 * bit_counts > n_shingles
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _shingle_blocks(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in blocks, to avoid holding all of a long text's words in memory."""
    words, start, n_words = [], 0, 0
    while start < len(text):
        space = _SPACE.search(text, start + SLICE_BYTES)
        end = space.end() if space else len(text)
        new_words = text[start:end].lower().split()
        words = words[max(0, len(words) - width + 1) :] + new_words
        yield map(b" ".join, zip(*(words[i:] for i in range(width))))
        start, n_words = end, n_words + len(new_words)
    if 0 < n_words < width:
        yield iter([b" ".join(words)])
