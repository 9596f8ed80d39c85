"""Byte-level byte-pair encoding (BPE) and decoding of text columns.

Each task pre-tokenizes its texts into pieces and encodes each distinct piece once. Pieces are
bucketed by length into padded matrices, where each step merges the leftmost lowest-rank pair of
every piece. Pieces too long for a matrix are concatenated, and each step merges all their
lowest-rank pairs.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlore.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. The regex module classifies them as letters or
# numbers, but the tokenizer libraries do not.
_NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_CLASS = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), f"[{_NEWER_UNICODE_RANGES}]"
)

_ID_BITS, _PLACE_BITS = 21, 10
# Used as matrix padding and as the rank of an unmergeable pair.
_SENTINEL_ID = (1 << _ID_BITS) - 1
_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 512)
_MATRIX_CELLS = 1 << 17
# Larger batches have a higher share of duplicate words, which are encoded only once.
ENCODE_BATCH_BYTES = 3 << 20


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode each text as token ids, without truncation or special tokens.

    Null and empty texts produce no tokens. The ids depend only on the text, so duplicate rows get
    the same ids regardless of other columns. An empty table produces no rows.
    """
    return map_texts(vocabulary.encode, text, "array<int>", ENCODE_BATCH_BYTES)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, skipping nulls and out-of-vocabulary ids."""
    tokens = vocabulary.tokens

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
        token_bytes = pa.ListArray.from_arrays(
            _list_offsets(id_lists), tokens.take(valid_ids).fill_null(b"")
        )
        return pc.binary_join(token_bytes, b"")

    return decode_batch(ids)


def token_ids_to_bytes(ids: Column | str) -> Column:
    """Serialize token ids as little-endian unsigned 32-bit integers, the format trainers read.

    A null list is treated as empty, and null ids are skipped.
    """

    @F.arrow_udf("binary")
    def serialize_batch(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten()
        data = flat_ids.drop_null().to_numpy().astype("<u4").view(np.uint8)
        offsets = lengths_to_offsets(flat_ids.is_valid())[_list_offsets(id_lists)]
        return unflatten_bytes(data, 4 * offsets).cast(pa.binary())

    return serialize_batch(ids)


class PairTable:
    """An open-addressing hash table mapping a pair of adjacent token ids to their merged id."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._bits = (4 * len(merged) + 1).bit_length()
        self._slots = np.full(1 << self._bits, -1, np.int64)
        entries = (left << _ID_BITS | right) << _ID_BITS | merged
        indices = self._home(entries >> _ID_BITS)
        while len(entries):
            is_free = self._slots[indices] < 0
            self._slots[indices[is_free]] = entries[is_free]
            collided = self._slots[indices] != entries
            entries = entries[collided]
            indices = (indices[collided] + 1) % len(self._slots)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * 0x2545F4914F6CDD1D >> 64 - self._bits) & (len(self._slots) - 1)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged id, which is also its rank.

        Missing pairs return ``_SENTINEL_ID``, the low bits of an empty slot.
        """
        keys = left.astype(np.int64) << _ID_BITS | right
        home_slots = self._home(keys)
        found = self._slots.take(home_slots)
        probing = np.flatnonzero((found >> _ID_BITS != keys) & (found >= 0))
        step = 1
        while len(probing):
            found[probing] = entries = self._slots.take(
                home_slots[probing] + step, mode="wrap"
            )
            probing = probing[(entries >> _ID_BITS != keys[probing]) & (entries >= 0)]
            step += 1
        return (found & _SENTINEL_ID).astype(np.int32)


class Vocabulary:
    """A BPE vocabulary and its merge rules, where each token's id is also its merge rank.

    With ``whole_pieces``, a piece already in the vocabulary is encoded directly, skipping merges.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        pattern: str = SPLIT_PATTERN,
        whole_pieces: bool = False,
    ):
        if max(ids.values()) >= _SENTINEL_ID:
            raise ValueError(f"Token ids must be less than {_SENTINEL_ID}")
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._pattern = pattern
        self._whole_pieces = whole_pieces
        self._pairs = PairTable([(ids[a], ids[b], ids[a + b]) for a, b in merges])
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)

    @classmethod
    def from_ranks(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a ``.tiktoken`` file. Any two tokens whose concatenation is a token can merge."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        splits = ((token[:i], token[i:]) for token in ids for i in range(1, len(token)))
        merges = [
            (left, right) for left, right in splits if left in ids and right in ids
        ]
        return cls(ids, merges, pattern, whole_pieces=True)

    @classmethod
    def from_json(cls, path: str) -> Vocabulary:
        """Load the vocabulary and merges from a plain byte-level ``tokenizers`` JSON file."""
        spec = json.loads(Path(path).read_bytes())
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_plain = (
            pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
        )
        if spec["normalizer"] or not is_plain:
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        # These files store printable bytes as is and map the rest to code points from U+0100.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)).difference(printable)), 0x100)
        )
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1")
            for token in model["vocab"]
        }
        ids = {
            token_bytes[token]: token_id for token, token_id in model["vocab"].items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(token_bytes[left], token_bytes[right]) for left, right in pairs]
        if np.any(np.diff([ids[left + right] for left, right in merges]) <= 0):
            raise ValueError(f"The ids of {path} do not follow the order of its merges")
        return cls(ids, merges, whole_pieces=model.get("ignore_merges", False))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        data, text_starts = flatten_bytes(texts)
        word_starts = self._word_starts(data, text_starts)
        words = unflatten_bytes(data, word_starts).dictionary_encode()
        word_ids = self._encode_words(words.dictionary.cast(pa.string()))
        return _concat_list_groups(
            word_ids.take(words.indices), np.searchsorted(word_starts, text_starts)
        )

    def _word_starts(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Find byte offsets that no match of the default pattern spans, using ASCII checks only:
        the end of a run of letters, the start of whitespace, and just after a single newline.
        """
        is_start = np.zeros(len(data) + 1, bool)
        if self._pattern == SPLIT_PATTERN:
            is_letter = (data | 0x20) - 0x61 < 26
            is_visible = data - 0x21 < 94
            is_newline = data == 0x0A
            is_start[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            is_start[1:-1] |= is_visible[:-1] & (is_newline[1:] | (data[1:] == 0x20))
            is_start[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
        is_start[text_starts] = True
        return np.flatnonzero(is_start)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_piece = np.zeros(len(words), bool)
        if self._pattern == SPLIT_PATTERN:
            is_piece = np.asarray(pc.match_substring_regex(words, r"^ ?\pL+$"))
        words_to_split = words.filter(~is_piece)
        pattern = self._pattern
        if pc.any(
            pc.match_substring_regex(words_to_split, _NEWER_UNICODE_CLASS)
        ).as_py():
            pattern = "(?V1)" + regex.sub(
                r"\\p\{[LN]\}", rf"[\g<0>--{_NEWER_UNICODE_CLASS}]", pattern
            )
        matches = map(regex.compile(pattern).findall, words_to_split.to_pylist())
        split_words = pa.array(matches, pa.list_(pa.string()))
        whole_words = pa.ListArray.from_arrays(
            np.arange(is_piece.sum() + 1), words.filter(is_piece)
        )
        indices = (
            np.where(
                is_piece, is_piece.cumsum(), len(whole_words) + (~is_piece).cumsum()
            )
            - 1
        )
        word_pieces = pa.concat_arrays([whole_words, split_words]).take(indices)

        pieces = word_pieces.flatten().cast(pa.binary()).dictionary_encode()
        piece_ids = self._encode_pieces(pieces.dictionary)
        return _concat_list_groups(
            piece_ids.take(pieces.indices), _list_offsets(word_pieces)
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces in one buffer, overwriting each piece's bytes with its right-padded ids."""
        data, offsets = flatten_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        buffer = np.append(self._byte_ids[data], np.int32(_SENTINEL_ID))
        buckets = np.searchsorted(_BUCKET_WIDTHS, lengths)
        if self._whole_pieces:
            token_ids = (
                pc.index_in(pieces, self.tokens).fill_null(_SENTINEL_ID).to_numpy()
            )
            is_token = token_ids != _SENTINEL_ID
            buffer[:-1][is_token.repeat(lengths)] = _SENTINEL_ID
            buffer[starts[is_token]], buckets[is_token] = token_ids[is_token], -1

        for bucket, width in enumerate(_BUCKET_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            positions = np.arange(width + 1)[:, None]
            for batch_start in range(0, len(piece_indices), _MATRIX_CELLS // width):
                batch = piece_indices[
                    batch_start : batch_start + _MATRIX_CELLS // width
                ]
                indices = np.where(
                    positions < lengths[batch], starts[batch] + positions, len(data)
                )
                buffer[indices] = self._merge_matrix(buffer.take(indices))
        if (is_long := buckets == len(_BUCKET_WIDTHS)).any():
            indices = np.flatnonzero(is_long.repeat(lengths))
            indices = np.insert(
                indices, lengths_to_offsets(lengths[is_long]), len(data)
            )
            buffer[indices] = self._merge_long(buffer.take(indices))

        token_indices = np.flatnonzero(buffer != _SENTINEL_ID)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_indices, offsets), buffer[token_indices]
        )

    def _merge_matrix(self, ids: np.ndarray) -> np.ndarray:
        """Apply merges until none remain. The matrix is transposed, ``[position, piece]``, so that
        every operation runs over contiguous memory. Each piece must end in padding."""
        merged = np.full_like(ids, _SENTINEL_ID)
        positions, pieces = np.arange(len(ids), dtype=np.int32)[:, None], np.arange(
            ids.shape[1]
        )
        ranks = np.full_like(ids, _SENTINEL_ID)
        ranks[:-1] = self._pairs.lookup(ids[:-1].ravel(), ids[1:].ravel()).reshape(
            -1, len(pieces)
        )
        while len(pieces):
            best = (ranks << _PLACE_BITS | positions).min(axis=0)
            is_done = best >> _PLACE_BITS == _SENTINEL_ID
            if is_done.any():
                merged[: len(ids), pieces[is_done]] = ids[:, is_done]
                active = np.flatnonzero(~is_done)
                ids, ranks, best, pieces = (
                    x.take(active, -1) for x in (ids, ranks, best, pieces)
                )

            new_ids = best >> _PLACE_BITS
            merge_pos = best & (1 << _PLACE_BITS) - 1
            positions = positions[:-1]
            cols = np.arange(len(pieces))
            shift_mask = positions >= merge_pos
            ids, ranks = (x[:-1] + shift_mask * (x[1:] - x[:-1]) for x in (ids, ranks))
            ids[merge_pos, cols] = new_ids
            ranks[merge_pos, cols] = self._pairs.lookup(
                new_ids, ids[merge_pos + 1, cols]
            )
            # At position 0 the index wraps around to the padding, which never merges.
            ranks[merge_pos - 1, cols] = self._pairs.lookup(
                ids[merge_pos - 1, cols], new_ids
            )
        return merged

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Apply the same merges to long pieces, for which ``_merge_matrix`` takes quadratic time.

        The pieces are concatenated, with padding around each. Pairs are queued by rank, and a
        doubly linked list replaces compaction, so each step touches only the pairs it merges.
        """
        positions = np.arange(len(ids), dtype=np.int32)
        prev_pos = positions - 1
        next_pos = positions + 1
        ranks = np.full_like(ids, _SENTINEL_ID)
        pairs_by_rank, rank_heap = defaultdict(list), []

        def enqueue_pairs(indices: np.ndarray) -> None:
            ranks[indices] = pair_ranks = self._pairs.lookup(
                ids[indices], ids[next_pos[indices]]
            )
            indices = indices[pair_ranks.argsort()][
                : np.count_nonzero(pair_ranks != _SENTINEL_ID)
            ]
            unique_ranks, starts = (
                x.tolist() for x in np.unique(ranks[indices], return_index=True)
            )
            for rank, start, stop in zip(unique_ranks, starts, [*starts[1:], None]):
                if rank not in pairs_by_rank:
                    heapq.heappush(rank_heap, rank)
                pairs_by_rank[rank].append(indices[start:stop])

        enqueue_pairs(positions[:-1])
        while rank_heap:
            indices = np.concatenate(
                pairs_by_rank.pop(rank := heapq.heappop(rank_heap))
            )
            if not len(indices := np.unique(indices[ranks[indices] == rank])):
                continue
            # When pairs overlap, as in a run of one token, merge every other pair from the left.
            ordinals = np.arange(len(indices))
            run_start = np.maximum.accumulate(
                ordinals * np.append(True, indices[1:] != next_pos[indices[:-1]])
            )
            merge_pos = indices[(ordinals - run_start) % 2 == 0]
            merge_pos = merge_pos[
                : self._undisturbed(ids, merge_pos, prev_pos, next_pos, rank)
            ]
            removed_pos = next_pos[merge_pos]
            ids[merge_pos], ids[removed_pos], ranks[removed_pos] = (
                rank,
                _SENTINEL_ID,
                _SENTINEL_ID,
            )
            next_pos[merge_pos], prev_pos[next_pos[removed_pos]] = (
                next_pos[removed_pos],
                merge_pos,
            )
            enqueue_pairs(
                np.concatenate(
                    [prev_pos[merge_pos], indices[ids[indices] != _SENTINEL_ID]]
                )
            )
        return ids

    def _undisturbed(
        self,
        ids: np.ndarray,
        merge_pos: np.ndarray,
        prev_pos: np.ndarray,
        next_pos: np.ndarray,
        rank: int,
    ) -> int:
        """Count the merges that can be applied before a newly formed lower-rank pair takes priority."""
        if len(merge_pos) == 1:
            return 1
        new_ids = np.full_like(merge_pos, rank)
        is_adjacent = np.append(
            False, prev_pos[merge_pos[1:]] == next_pos[merge_pos[:-1]]
        )
        left = np.concatenate(
            [np.where(is_adjacent, rank, ids[prev_pos[merge_pos]]), new_ids]
        )
        right = np.concatenate([new_ids, ids[next_pos[next_pos[merge_pos]]]])
        creates_lower_rank = (
            (self._pairs.lookup(left, right) < rank).reshape(2, -1).any(axis=0)
        )
        return (
            int(creates_lower_rank.argmax()) + 1
            if creates_lower_rank.any()
            else len(merge_pos)
        )


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0))


def _concat_list_groups(lists: pa.ListArray, group_starts: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_starts), lists.values)
