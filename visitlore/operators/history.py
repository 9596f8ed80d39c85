"""Point-in-time search: query the collection as of the time of each question."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlore.functions.times import to_epoch_micros
from visitlore.operators import records, retrieval
from visitlore.operators.balance import join_with_skew_handling, spread
from visitlore.operators.blocks import Selection
from visitlore.operators.conditions import InInterval
from visitlore.operators.encoders import Encoder, embed
from visitlore.operators.merge import latest_per_key
from visitlore.sources.workspace import materialize

_MAX_TIMESTAMP = 2**63 - 1

# Segment tree layout: root node 1 spans all time buckets, and node n has children 2n and 2n + 1.
_TIME_LEVELS = 4
_LEAVES = 2**_TIME_LEVELS
_ANCESTOR_NODES = f"""transform(sequence(0, {_TIME_LEVELS}),
    up -> string(shiftright({_LEAVES} + own, up))) AS open_scopes"""
_COVERING_NODES = f"""CAST(flatten(transform(
    transform(sequence(0, {_TIME_LEVELS}), up -> struct(
        shiftright({_LEAVES} + low - 1, up) + 1 AS start,
        shiftright({_LEAVES} + high + 1, up) AS stop)),
    row -> if(row.start >= row.stop, array(), array_compact(array(
        if(row.start % 2 = 1, row.start, NULL), if(row.stop % 2 = 1, row.stop - 1, NULL))))
    )) AS array<string>) AS open_scopes"""


def record_versions(events: DataFrame, seq_span: int) -> DataFrame:
    """Return every indexed version with its ``document``, valid from ``since`` to ``until``.

    A version is superseded as soon as one with a higher ``seq`` is logged, so a version that
    arrives after that is never valid. Each record's history is sorted in chunks of ``seq_span`` log
    positions, so no single task sorts the full history of a hot key.
    """
    writes = records.with_reason(events).filter("reason IS NULL")
    writes = materialize(
        records.with_document(latest_per_key(writes, ["seq"])).select(
            "record_id",
            "seq",
            "document",
            F.struct("metadata.patient_name", "metadata.patient_mrn").alias("metadata"),
            to_epoch_micros(F.col("logged_at")).alias("since"),
            F.expr(f"seq DIV {seq_span} AS stretch"),
        ),
        "writes",
    )

    def superseded_at(order_col: str, *partition_cols: str):
        window = Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
        return F.min("since").over(window.rowsBetween(Window.unboundedPreceding, -1))

    chunks = writes.groupBy("record_id", "stretch").agg(F.min("since").alias("since"))
    chunk_ends = chunks.withColumn("ahead", superseded_at("stretch", "record_id")).drop(
        "since"
    )
    until = F.least(
        superseded_at("seq", "record_id", "stretch"), "ahead", F.lit(_MAX_TIMESTAMP)
    )
    versions = writes.join(chunk_ends, ["record_id", "stretch"]).withColumn(
        "until", until
    )
    return versions.filter("since < until").drop("stretch", "ahead")


def point_in_time_search(
    prompts: DataFrame, versions: DataFrame, encoder: Encoder, k: int, **options
) -> DataFrame:
    """Return each prompt's top k versions as of its ``received_at``, applying the patient filter.

    No historical snapshot is rebuilt. Time is split into quantile buckets of the prompts, which
    form the leaves of a segment tree. A version is assigned to the few nodes that cover its
    validity interval, and a prompt searches only the nodes on the path from its bucket to the root.
    Each distinct document is embedded once.
    """
    as_of = to_epoch_micros(F.col("received_at")).alias("at")
    vector = embed("prompt", encoder).alias("embedding")
    queries = materialize(
        prompts.select("prompt_id", "names", "mrns", as_of, vector), "prompts"
    )
    quantiles = F.lit([n / _LEAVES for n in range(1, _LEAVES)])
    time_aggs = F.percentile_approx("at", quantiles), F.min("at"), F.max("at")
    boundaries, min_time, max_time = queries.agg(*time_aggs).first()

    def bucket_sql(ts: str) -> str:
        return f"size(filter(array({', '.join(map(str, boundaries or [0]))}), cut -> cut <= {ts}))"

    in_range = versions.filter(
        (F.col("since") <= max_time) & (F.col("until") > min_time)
    )
    in_range = materialize(
        in_range.withColumnRenamed("record_id", "record"), "versions"
    )
    documents = spread(in_range, "document").select("document").distinct()
    vectors = materialize(
        documents.withColumn("embedding", embed("document", encoder)), "vectors"
    )
    candidates = join_with_skew_handling(
        in_range, "seq", {"document": vectors}
    ).selectExpr(
        "*",
        "seq AS record_id",
        f"{bucket_sql('since')} AS low",
        f"{bucket_sql('until - 1')} AS high",
    )
    hits = retrieval.filtered_search(
        queries.selectExpr("*", f"{bucket_sql('at')} AS own").selectExpr(
            "*", _ANCESTOR_NODES
        ),
        candidates.selectExpr("*", _COVERING_NODES),
        Selection(k, conditions=(InInterval("at", "since", "until"),)),
        columns=["record", "until"],
        width=encoder.width,
        **options,
    )
    return hits.select(
        "prompt_id",
        "rank",
        F.col("record").alias("record_id"),
        F.col("record_id").alias("seq"),
        F.round("score", 6).alias("score"),
        (F.col("until") != _MAX_TIMESTAMP).alias("superseded"),
    )
