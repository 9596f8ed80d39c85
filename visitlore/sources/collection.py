"""A persistent, named collection of documents and their embeddings."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from visitlore.operators.encoders import Encoder
from visitlore.schemas import EMBEDDING_DIM, FILE_SCHEMAS, PATIENT_COLUMNS, ddl
from visitlore.sources.layouts import BucketedTable

# For entries from change messages, ``image`` holds the full JSON row, including unexpected fields.
COLLECTION_SCHEMA = {
    **FILE_SCHEMAS["vector_entry"],
    "image": "string",
    "seq": "bigint",
    "deleted": "boolean",
}

_PROPERTIES_FILE = "_collection.json"


class EncoderMismatchError(ValueError):
    """The collection was embedded with a different encoder, so scores would be meaningless."""


class VectorCollection(BucketedTable):
    """Vector store keyed by ``record_id``. Opening a missing collection creates an empty one.

    The embedding dimension and metric are persisted, and opening with different values is an error.
    Each write also records its ``encoder``; exported vectors have none. With a different encoder,
    the collection can be replaced but not appended to or searched.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        encoder: Encoder | None = None,
        name: str = "appointments",
        width: int = EMBEDDING_DIM,
        metric: str = "inner_product",
        **options,
    ):
        options |= {
            "schema": ddl(COLLECTION_SCHEMA),
            "note": encoder.name if encoder else "",
        }
        super().__init__(
            spark, f"{folder}/{name}", "record_id", PATIENT_COLUMNS, **options
        )
        self.width = encoder.width if encoder else width
        self.metric = metric
        properties = {"width": self.width, "metric": metric}
        if not self.folder.exists(_PROPERTIES_FILE):
            self.folder.create_text(_PROPERTIES_FILE, json.dumps(properties))
        elif (
            stored_properties := json.loads(self.folder.read_text(_PROPERTIES_FILE))
        ) != properties:
            raise ValueError(
                f"Collection {name} was created with {stored_properties}, not {properties}"
            )

    def append(self, rows: DataFrame, tag: str) -> None:
        self._check_encoder()
        super().append(rows, tag)

    def current(self) -> DataFrame:
        self._check_encoder()
        return super().current()

    def searchable(self) -> DataFrame:
        """Return non-deleted ``locatable`` rows. Prompts must use the recorded encoder, if any."""
        if not self.note and (encoder_names := self.notes() - {""}):
            raise EncoderMismatchError(
                f"{self.folder.path} can only be searched with {encoder_names}"
            )
        self._check_encoder()
        return self.locatable().filter("NOT deleted").drop("deleted")

    def _check_encoder(self) -> None:
        if self.note and (other_encoders := self.notes() - {"", self.note}):
            raise EncoderMismatchError(
                f"{self.folder.path} was embedded with {other_encoders}, not {self.note}"
            )
