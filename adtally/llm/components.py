"""Connected components of a graph of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import stored

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return each node's ``id`` and ``component``, given edges between ``id`` and ``other``.

    A component is labelled with the id of one of its nodes. Each node selects the node with the
    lowest hash among itself and its neighbours as its representative, and nodes with the same
    representative are merged (Lacki et al., 2018). This contraction shrinks the graph by a constant
    factor and repeats until at most ``max_edges_per_task`` edges remain for a single task.
    ``edges`` is read multiple times, so it should be cheap to scan.
    """
    edges = edges.select("id", "other")
    if edges.count() <= max_edges_per_task:
        return stored(
            edges.coalesce(1).mapInArrow(_label_in_memory, "id long, component long")
        )

    endpoints = F.array("id", "other")
    candidates = edges.withColumn("node", F.explode(endpoints)).withColumn(
        "pick", F.explode(endpoints)
    )
    priority = F.struct(F.xxhash64(F.lit(seed), "pick"), "pick")
    representatives = stored(
        candidates.groupBy("node").agg(F.min(priority)["pick"].alias("pick"))
    )
    merged = edges
    for endpoint in ("id", "other"):
        merged = merged.join(
            representatives.withColumnRenamed("node", endpoint), endpoint
        )
        merged = merged.drop(endpoint).withColumnRenamed("pick", endpoint)
    merged = merged.select(F.least("id", "other"), F.greatest("id", "other")).toDF(
        "id", "other"
    )
    contracted = stored(merged.filter(F.col("id") != F.col("other")).distinct())
    labels = connected_components(
        contracted, max_edges_per_task, seed + 1
    ).withColumnRenamed("id", "pick")
    component = F.coalesce("component", "pick").alias("component")
    return stored(
        representatives.join(labels, "pick", "left").select(
            F.col("node").alias("id"), component
        )
    )


def _label_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label components using union-find with path compression, keeping the smaller root."""
    edges = [np.stack([batch["id"], batch["other"]]) for batch in batches]
    nodes, endpoints = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *edges]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"id": nodes, "component": nodes[roots]})
