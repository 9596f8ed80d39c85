"""Publish changes to a maintained summary as a change feed for the indexer to consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlore.operators import changes
from visitlore.operators.ordering import with_random_position
from visitlore.operators.summaries import Summary
from visitlore.schemas import FILE_SCHEMAS, ddl
from visitlore.sources.tables import Tables, table_path
from visitlore.sources.workspace import materialize
from visitlore.streaming.upkeep import SummaryUpkeep

_POSITION_BITS = 36


class ChangeFeed(SummaryUpkeep):
    """Maintains a summary and appends each actual change to ``change_message`` in ``folder``.

    Messages are published before the summary is written. If the job stops in between, they are
    republished with the same ``seq``, which consumers use to deduplicate them.
    """

    def __init__(
        self,
        spark: SparkSession,
        summary: Summary,
        snapshot: Tables,
        folder: str,
        **options,
    ):
        super().__init__(spark, summary, snapshot, folder, **options)
        self._spark = spark
        self._path = table_path(folder, "change_message")

    def _store_summary(self) -> None:
        if not self.table.exists():
            self._publish(
                self._spark.read.schema(ddl(FILE_SCHEMAS["change_message"])).parquet()
            )
        super()._store_summary()

    def _write(self, events: DataFrame, messages: DataFrame, tag: str) -> None:
        source_messages = changes.filter_topics(messages, *self.log.topics)
        max_logged_at = source_messages.agg(F.max("logged_at").cast("string")).first()[
            0
        ]
        row = F.coalesce("after", "before")
        key = F.struct(*(row[name].alias(name) for name in self.summary.key))
        events = materialize(events.withColumn("key", key), "events")
        sequenced_events = with_random_position(events, "key", 0, "feed").withColumns(
            {
                "seq": F.col("position") + (self.table.version() << _POSITION_BITS),
                "logged_at": F.lit(max_logged_at).cast("timestamp_ntz"),
            }
        )
        self._publish(changes.with_message(sequenced_events, self.summary.name))
        super()._write(events, messages, tag)

    def _publish(self, messages: DataFrame) -> None:
        messages.select(*FILE_SCHEMAS["change_message"]).write.parquet(
            self._path, mode="append"
        )
