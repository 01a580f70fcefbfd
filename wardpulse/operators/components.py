"""Connected components for graphs of any diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020): each node is merged into the neighbour with the smallest hash, which removes a constant
fraction of the nodes per iteration even on a long chain. Once the remaining edge count fits in one
task, a vectorised union-find completes the labelling.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.operators.joins import Lookup
from wardpulse.schemas import schema_of
from wardpulse.session import materialize, get_max_rows_per_task

# Upper limit on edges for the single-task step, even if ``get_max_rows_per_task`` allows more.
MAX_SINGLE_TASK_EDGES = 100_000


def _materialize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialize(
        edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``target`` with the lowest hash among itself and its neighbours."""
    ranked = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("best")
        )
        .groupBy("node")
        .agg(F.min("best")["node"].alias("target"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    joined = mapping.join(df.withColumn("node", F.col(column)), "left")
    return joined.withColumn(column, F.coalesce("target", column)).drop(
        "node", "target"
    )


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge roots into smaller roots and compress paths until each edge lies within one tree."""
    frames = list(batches)
    if not frames:
        return
    codes, nodes = pd.factorize(pd.concat(frames).to_numpy().ravel())
    edges = codes.reshape(-1, 2)
    root = np.arange(len(nodes))
    while (root[edges[:, 0]] != root[edges[:, 1]]).any():
        np.minimum.at(root, root[edges].max(axis=1), root[edges].min(axis=1))
        while (root[root] != root).any():
            root = root[root]
    yield pd.DataFrame({"node": nodes, "target": nodes[root]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge ``(a, b)`` to another node.

    Node IDs must be non-null numbers or strings. Each component is labelled with an arbitrary one
    of its nodes.
    """
    edges = _materialize_edges(edges)
    contractions = []
    for seed in itertools.count():
        if edges.count() <= min(
            MAX_SINGLE_TASK_EDGES, get_max_rows_per_task(edges.sparkSession)
        ):
            break
        mapping = Lookup(_contraction_targets(edges, seed), ["node"])
        contractions.append(mapping.rows)
        edges = _materialize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )

    node_type = edges.schema["a"].dataType
    labels = edges.coalesce(1).mapInPandas(
        _union_find, schema_of(node=node_type, target=node_type)
    )
    for contraction in reversed(contractions):
        origins = contraction.toDF("origin", "reached")
        labels = _relabel_nodes(origins, "reached", Lookup(labels, ["node"])).toDF(
            "node", "target"
        )
    return labels.withColumnRenamed("target", "component")


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component`` to rows unique on ``node_col``. An isolated node is its own component."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    return nodes.join(components, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )
