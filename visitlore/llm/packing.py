"""Pack tokenized documents into training sequences, splitting only those that are too long.

This is best-fit packing (Ding et al., 2024). Spark hash-partitions the pieces into pools, each an
unbiased sample of the corpus, and every pool is packed by bin completion.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlore.functions.binding import unique_column_name
from visitlore.llm.arrays import unflatten_bytes, lengths_to_offsets, slice_bounds
from visitlore.llm.bin_completion import bin_count_lower_bound, pack_lengths
from visitlore.llm.bpe import ENCODE_BATCH_BYTES, Vocabulary
from visitlore.llm.frames import get_shuffle_partitions, stage_and_count

STEPS_PER_PIECE = 25

# Smaller pools get the same search budget as a pool of this size.
_MIN_SEARCHED_PIECES = 5_000
# Target partition size as a fraction of a pool, so random skew does not create a tiny second pool.
_POOL_FILL = 0.95
_SEQUENCE_BITS = 36
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "pool", "pool_gap")


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the token ids into pieces.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, with the token ids encoded as
    little-endian unsigned 32-bit integers.

    Every piece except a document's first has exactly ``capacity`` tokens. A null or empty text
    produces only ``eos_id``. Rows with null or duplicate ids are processed like any other. Empty
    input returns no rows, and other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_bounds(batch["text"], ENCODE_BATCH_BYTES):
                encoded = vocabulary.encode(batch["text"][row_slice])
                offsets = encoded.offsets.to_numpy()
                ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
                    "<u4"
                )
                doc_lengths = np.diff(offsets).astype(np.int64) + 1
                n_pieces = -(-doc_lengths // capacity)
                doc_index = np.arange(len(doc_lengths)).repeat(n_pieces)
                piece_index = (
                    np.arange(len(doc_index)) - lengths_to_offsets(n_pieces)[doc_index]
                )
                stops = (
                    doc_lengths[doc_index]
                    - (n_pieces[doc_index] - 1 - piece_index) * capacity
                )
                lengths = np.minimum(stops, capacity)
                id_bytes = unflatten_bytes(
                    ids.view(np.uint8), 4 * lengths_to_offsets(lengths)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_index),
                        "piece": piece_index.astype(np.int32),
                        "start": stops - lengths,
                        "length": lengths,
                        "ids": id_bytes.cast(pa.binary()),
                    }
                )

    texts = docs.select(id_column, text_column).toDF("doc_id", "text")
    schema = (
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    )
    return texts.mapInArrow(tokenize_batches, schema)


def pack(
    pieces: DataFrame,
    capacity: int,
    key: Sequence[str] = ("doc_id", "piece"),
    pool_size: int = 32_768,
    steps_per_piece: float = STEPS_PER_PIECE,
) -> DataFrame:
    """Assign pieces to sequences, adding ``sequence_id``, ``offset``, ``pool`` and ``pool_gap``.

    A sequence's pieces are contiguous from offset 0, with a total ``length`` of at most
    ``capacity``. Pieces are partitioned into pools by the hash of ``key``. A task holds one pool in
    memory at a time: ``pool_size`` lengths, without the token ids.

    A pool's search stops when its packing is proven optimal or the ``steps_per_piece`` budget runs
    out. An infinite budget searches until optimality is proven, which can be very slow.
    ``pool_gap`` is the pool's sequence count minus its lower bound, which is the most sequences a
    better packing could save.

    Duplicate rows are placed separately, and pieces of equal length are assigned in hash order.
    Pieces whose length is null or outside 1 to ``capacity`` get nulls. Empty input returns no rows,
    and the new columns replace any existing columns with the same names.
    """
    row_id_column = unique_column_name(pieces, "number")
    with_row_ids = pieces.withColumn(row_id_column, F.monotonically_increasing_id())
    staged, n_pieces = stage_and_count(with_row_ids.drop(*_PLACEMENT_COLUMNS), "pieces")
    n_partitions = min(
        get_shuffle_partitions(pieces), 1 + int(n_pieces / (_POOL_FILL * pool_size))
    )
    placements = (
        staged.filter(F.col("length").between(1, capacity))
        .select(row_id_column, "length", F.xxhash64(*key))
        .toDF("number", "length", "draw")
        .repartition(n_partitions, "draw", "length")
        .sortWithinPartitions("draw", "number")
        .mapInArrow(
            partial(
                _pack_pools,
                capacity=capacity,
                pool_size=pool_size,
                steps=steps_per_piece,
            ),
            ", ".join(f"{name} long" for name in ("number", *_PLACEMENT_COLUMNS)),
        )
    )
    return staged.join(
        placements.withColumnRenamed("number", row_id_column), row_id_column, "left"
    ).drop(row_id_column)


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its piece ``lengths`` for attention masks.

    Offsets are unique within a sequence, so the piece order is deterministic. Unassigned pieces are
    dropped, empty input returns no rows, and other columns are ignored.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    assigned = packed.dropna(subset="sequence_id")
    return assigned.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces["length"].alias("lengths")
    )


def _pack_pools(
    batches: Iterator[pa.RecordBatch], capacity: int, pool_size: int, steps: float
) -> Iterator[pa.RecordBatch]:
    first_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
    for pool in _iter_pools(batches, pool_size):
        lengths = pool["length"].to_numpy()
        row_ids = np.empty(len(pool), np.int64)
        bins = pack_lengths(
            lengths, capacity, steps * max(len(pool), _MIN_SEARCHED_PIECES)
        )
        gap = len(bins) - bin_count_lower_bound(
            np.bincount(lengths, minlength=capacity + 1)
        )

        slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
        slots_per_bin = np.fromiter(map(len, bins), np.int64)
        bin_index = np.arange(len(bins)).repeat(slots_per_bin)
        offsets = lengths_to_offsets(slot_lengths)
        # Pieces of equal length are interchangeable, so match pieces to slots in sorted order.
        row_ids_by_length = pool["number"].to_numpy()[lengths.argsort(kind="stable")]
        row_ids[slot_lengths.argsort(kind="stable")] = row_ids_by_length
        yield pa.record_batch(
            {
                "number": row_ids,
                "sequence_id": first_sequence_id + bin_index,
                "offset": offsets[:-1]
                - offsets[lengths_to_offsets(slots_per_bin)][bin_index],
                "pool": np.full(len(pool), first_sequence_id),
                "pool_gap": np.full(len(pool), gap),
            }
        )
        first_sequence_id += len(bins)


def _iter_pools(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        while len(rows) >= size:
            yield rows[:size]
            rows = rows[size:]
        buffered = rows.to_batches() if len(rows) else []
    if buffered:
        yield pa.Table.from_batches(buffered)
