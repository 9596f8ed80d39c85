"""Base class for persisted search indexes, with idempotent updates and rebuilds as they grow."""

from __future__ import annotations

import json
import math
from abc import ABC, abstractmethod
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlore.functions.vectors import packed
from visitlore.operators.blocks import INNER_PRODUCT, Selection
from visitlore.operators.merge import merge_newer
from visitlore.operators.similarity import nearest, select_top_hits
from visitlore.schemas import EMBEDDING_DIM
from visitlore.sources.pruning import enable_in_list_pushdown
from visitlore.sources.stored import KeyedTable, as_initial_snapshot
from visitlore.sources.workspace import materialize_with_count

ROW_COLUMNS = ["record_id", "seq", "deleted", "embedding"]


class IndexState(NamedTuple):
    """Index metadata: ``run`` is the latest write's version, and ``layout`` the last rebuild's.

    ``n_strays`` counts the outliers: rows added since that rebuild that do not fit its layout.
    """

    run: int
    layout: int
    n_laid_out: int
    n_added: int = 0
    n_strays: int = 0


class SearchIndex(ABC):
    """An index of entries keyed by ``record_id`` that prunes candidates for inner product search.

    A prompt's hits depend only on that prompt and the index. ``compared`` counts the prompt-entry
    pairs evaluated by this instance's searches, including those in retried tasks.
    """

    name: str
    placement: str
    rows_per_page: int | None = None

    def __init__(self, spark: SparkSession, folder: str, width: int = EMBEDDING_DIM):
        enable_in_list_pushdown(spark)
        self.spark, self.path, self.width = spark, f"{folder}/{self.name}", width
        schema = f"record_id string, seq long, deleted boolean, embedding binary, {self.placement}"
        options = {"schema": schema, "rows_per_page": self.rows_per_page}
        self.entries = KeyedTable(
            spark, f"{self.path}/entries", ["record_id"], **options
        )
        self.compared = spark.sparkContext.accumulator(0)

    def exists(self) -> bool:
        return self.entries.exists()

    def build(self, entries: DataFrame, tag: str = "whole") -> None:
        """Build the index from the given entries, replacing any existing index."""
        self._lay_out(self._packed(entries), tag)

    def add(self, entries: DataFrame, tag: str) -> None:
        """Upsert entries, idempotently per tag. Given ``seq`` and ``deleted``, the latest row wins.

        Entries are appended to the current layout until the index doubles in size or they no longer
        fit, which triggers a rebuild. The total rebuild cost is a constant multiple of the last one.
        """
        self._complete()
        if self.entries.has(tag):
            return
        if (state := self._state()) is None:
            return self.build(entries, tag)
        rows, n_rows = materialize_with_count(self._packed(entries), "packed")
        state = state._replace(
            run=self.entries.version() + 1, n_added=state.n_added + n_rows
        )
        if state.n_added > state.n_laid_out or not self._extend(
            rows, n_rows, state, tag
        ):
            self._lay_out(merge_newer(self._all_rows(), rows, ["record_id"]), tag)
        self._complete()

    def follow(self, collection: KeyedTable) -> None:
        """Sync the index with a collection's changes since the last call, including deletes."""
        tag = f"version-{collection.version()}"
        last_tag = self.entries.last_tag() or ""
        if tag == last_tag:
            return self._complete()
        was_synced = last_tag.startswith("version-")
        changes = (
            collection.since(int(last_tag.removeprefix("version-")))
            if was_synced
            else None
        )
        if changes is None:
            self.build(collection.read(), tag)
        else:
            self.add(changes, tag)

    def search(
        self,
        prompts: DataFrame,
        selection: Selection,
        ranked: bool = True,
        useful: float = -math.inf,
    ) -> DataFrame:
        """Run a ``nearest`` search using the index, returning exact scores.

        Callers that discard hits below a score cutoff can pass it as ``useful``. Hits below the
        cutoff may then be arbitrary entries rather than the best matches.
        """
        if selection.metric != INNER_PRODUCT or selection.conditions:
            raise ValueError("The index serves plain searches by inner product only")
        queries = prompts.select("prompt_id", "embedding")
        if (state := self._state()) is None:
            empty_entries = self.entries.current()
            return nearest(
                queries, empty_entries, selection, ranked=ranked, width=self.width
            )
        return select_top_hits(
            self._hits(queries, selection, useful, state), selection, ranked
        )

    @abstractmethod
    def _arranged(self, rows: DataFrame, state: IndexState) -> DataFrame:
        """Return all materialized rows with their ``placement`` columns for a new layout."""

    @abstractmethod
    def _extend(
        self, rows: DataFrame, n_rows: int, state: IndexState, tag: str
    ) -> bool:
        """Append materialized rows to the current layout, or return False if they do not fit."""

    @abstractmethod
    def _hits(
        self, prompts: DataFrame, selection: Selection, useful: float, state: IndexState
    ) -> DataFrame:
        """Return distinct (``prompt_id``, ``record_id``, ``score``) candidates covering all hits."""

    def _complete(self) -> None:
        """Update derived data to reflect the latest write to the entries table."""

    def _all_rows(self) -> DataFrame:
        return self.entries.read().select(ROW_COLUMNS)

    def _lay_out(self, rows: DataFrame, tag: str) -> None:
        rows, n_rows = materialize_with_count(rows, "packed")
        state = IndexState(version := self.entries.version() + 1, version, n_rows)
        self._at(state).replace(self._arranged(rows, state), tag)
        self._complete()

    def _at(self, state: IndexState) -> KeyedTable:
        """Return the entries table, configured to record this state on its next write."""
        self.entries.note = json.dumps(state)
        return self.entries

    def _state(self) -> IndexState | None:
        return (
            IndexState(*json.loads(note))
            if (note := self.entries.last_note())
            else None
        )

    def _packed(self, entries: DataFrame) -> DataFrame:
        """Pack the embeddings. Invalid vectors become tombstones, which hide older versions."""
        rows = (
            entries
            if "deleted" in entries.columns
            else as_initial_snapshot(entries.drop("seq"))
        )
        rows = rows.withColumn("embedding", packed("embedding", self.width))
        return rows.withColumn(
            "deleted", F.expr("deleted OR embedding IS NULL")
        ).select(ROW_COLUMNS)


def with_kth_best(prompts: DataFrame, hits: DataFrame, k: int) -> DataFrame:
    """Add each prompt's ``kth_best`` score; null with fewer than k hits. Assumes few hits each."""
    kth_best = F.get(F.sort_array(F.collect_list("score"), asc=False), k - 1).alias(
        "kth_best"
    )
    return prompts.join(hits.groupBy("prompt_id").agg(kth_best), "prompt_id", "left")
