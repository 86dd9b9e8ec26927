"""Connected components of a graph of any size, each labelled with its smallest node id."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormsieve.llm.workers import ship_package
from stormsieve.operators.joins import skew_join
from stormsieve.operators.sizing import get_rows_per_task
from stormsieve.sources.scratch import Materializer

EDGE_SCHEMA = "node long, parent long"


def connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return `node` and `component` for the edges (`left`, `right`), omitting component roots.

    The root is a component's smallest node. In each iteration, tasks of bounded size first contract
    their partition of the edges into stars, which solves a graph that fits in one task. Then each
    node's other parents are hooked to its minimum parent, and pointer jumping moves the node to its
    grandparent, halving path lengths. Both steps use aggregations and salted joins, so even a
    high-degree node is spread over many tasks.
    """
    ship_package(input_edges.sparkSession)
    endpoints = F.greatest("left", "right").alias("node"), F.least(
        "left", "right"
    ).alias("parent")
    edges = materialize(input_edges.select(*endpoints))
    while True:
        n_tasks = (
            math.ceil(edges.count() / get_rows_per_task(input_edges.sparkSession)) or 1
        )
        edges = materialize(
            edges.repartition(n_tasks).mapInArrow(_contract_local_edges, EDGE_SCHEMA)
        )
        if n_tasks == 1:
            return edges.toDF("node", "component")
        child_rows = edges.select("node", "parent", F.lit(1).alias("n_parents"))
        parent_rows = edges.select("parent", "parent", F.lit(0))
        nodes = materialize(
            child_rows.union(parent_rows)
            .groupBy("node")
            .agg(
                F.min("parent").alias("lowest"),
                ((F.sum("n_parents") > 0) & (F.count("*") > 1)).alias("unsettled"),
            )
        )
        if nodes.filter("unsettled").isEmpty():
            return edges.toDF("node", "component")
        min_parents = nodes.select("node", "lowest")
        hooked_edges = skew_join(edges, min_parents, ["node"]).select(
            "parent", "lowest"
        )
        grandparents = skew_join(
            min_parents, min_parents.toDF("lowest", "grandparent"), ["lowest"]
        )
        next_edges = hooked_edges.union(
            grandparents.select("node", "grandparent")
        ).toDF("node", "parent")
        edges = materialize(
            next_edges.filter(F.col("node") != F.col("parent")).distinct()
        )


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Link every node to the smallest node in its component within this partition."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    node_ids, endpoints = np.unique(
        np.stack([column.to_numpy() for column in edges]), return_inverse=True
    )
    roots = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = node_ids[roots] != node_ids
    yield pa.record_batch(
        [node_ids[has_parent], node_ids[roots[has_parent]]], ["node", "parent"]
    )
