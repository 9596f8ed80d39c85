"""Extra join conditions that a prompt and an entry in the same scope must meet to be compared.

Each condition declares the columns it needs from both sides. Within a task, it takes the two blocks
and the row indices of candidate pairs, as broadcastable NumPy arrays, and returns a boolean mask.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Condition(Protocol):
    @property
    def columns(self) -> tuple[list[str], list[str]]:
        """The required prompt columns and entry columns."""

    def admits(
        self,
        prompts: pa.Table,
        prompt_idx: np.ndarray,
        entries: pa.Table,
        entry_idx: np.ndarray,
    ) -> np.ndarray:
        """Return a boolean mask of the pairs that satisfy the condition."""


@dataclass(frozen=True)
class InInterval:
    """Require the prompt's numeric ``at`` to be in the entry's interval ``[since, until)``."""

    at: str
    since: str
    until: str

    @property
    def columns(self) -> tuple[list[str], list[str]]:
        return [self.at], [self.since, self.until]

    def admits(
        self,
        prompts: pa.Table,
        prompt_idx: np.ndarray,
        entries: pa.Table,
        entry_idx: np.ndarray,
    ) -> np.ndarray:
        values = prompts[self.at].to_numpy()[prompt_idx]
        since, until = (
            entries[name].to_numpy()[entry_idx] for name in (self.since, self.until)
        )
        return (since <= values) & (values < until)


@dataclass(frozen=True)
class OneOf:
    """Require the entry's ``value`` to be in the prompt's ``choices``.

    Null or empty ``choices`` match every entry.
    """

    choices: str
    value: str

    @property
    def columns(self) -> tuple[list[str], list[str]]:
        return [self.choices], [self.value]

    def admits(
        self,
        prompts: pa.Table,
        prompt_idx: np.ndarray,
        entries: pa.Table,
        entry_idx: np.ndarray,
    ) -> np.ndarray:
        unique_idx, inverse = np.unique(prompt_idx, return_inverse=True)
        choices = prompts[self.choices].take(unique_idx).combine_chunks()
        is_unfiltered = (choices.value_lengths().fill_null(0).to_numpy() == 0)[inverse]
        if is_unfiltered.all():
            return is_unfiltered
        encoded = choices.flatten().dictionary_encode()
        unknown_code = len(encoded.dictionary)
        codes = pc.index_in(
            entries[self.value].take(entry_idx), encoded.dictionary
        ).fill_null(unknown_code)
        allowed_keys = (
            pc.list_parent_indices(choices).to_numpy() * (unknown_code + 1)
            + encoded.indices.to_numpy()
        )
        return is_unfiltered | np.isin(
            inverse * (unknown_code + 1) + codes.to_numpy(), allowed_keys
        )


@dataclass(frozen=True)
class InBitmap:
    """Require the bit at the entry's ``number`` to be set in the prompt's ``marks`` bitmap.

    All bitmaps must have the same length.
    """

    marks: str
    number: str

    @property
    def columns(self) -> tuple[list[str], list[str]]:
        return [self.marks], [self.number]

    def admits(
        self,
        prompts: pa.Table,
        prompt_idx: np.ndarray,
        entries: pa.Table,
        entry_idx: np.ndarray,
    ) -> np.ndarray:
        unique_idx, inverse = np.unique(prompt_idx, return_inverse=True)
        bitmaps = np.frombuffer(
            b"".join(prompts[self.marks].take(unique_idx).to_pylist()), np.uint8
        )
        bitmaps = bitmaps.reshape(
            len(unique_idx), len(bitmaps) // max(1, len(unique_idx))
        )
        byte, bit = np.divmod(entries[self.number].to_numpy()[entry_idx], 8)
        return bitmaps[inverse, byte] & (128 >> bit).astype(np.uint8) > 0
