"""Connected components of a distributed graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.session import ensure_checkpoint_dir


LINKS_A_TASK = 1 << 20  # a graph with no more links is finished in one task


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links ``a`` to ``b``, and the smallest node of its component."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(places.reshape(-1), 2)
    label = np.arange(len(nodes))
    while np.any(label[a] != label[b]):
        low = np.minimum(label[a], label[b])
        for side in (label[a], label[b]):
            np.minimum.at(label, side, low)
        while np.any(label[label] != label):
            label = label[label]
    return nodes, nodes[label]


def _finished(links: DataFrame) -> DataFrame:
    """``node, component`` of a graph that fits in one task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [batch.to_numpy(np.int64) for batch in batches]
        if held:
            nodes, component = smallest_reachable(*np.concatenate(held).T)
            yield pd.DataFrame({"node": nodes, "component": component})

    return links.select("u", "v").coalesce(1).mapInPandas(run, "node long, component long")


def _stars(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the smallest of them all."""
    least = nodes.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected ``edges`` (``a, b``, both long).

    The component is its smallest node.  Rounds of large and small stars [1] pull
    every node towards it; each halves the paths at least, and no step gathers a
    node's neighbours, so hubs of any degree are safe.  A reliable checkpoint cuts
    the lineage after each round.  Once at most ``LINKS_A_TASK`` links are left, one task
    finishes them, which spares small graphs many short jobs.  NULL ends and loops are ignored.

    [1] R. Kiveris et al., Connected Components in MapReduce and Beyond, 2014.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def directed(pairs: DataFrame) -> DataFrame:
        larger, smaller = F.greatest("a", "b"), F.least("a", "b")
        return pairs.where("a <> b").select(larger.alias("u"), smaller.alias("v")).distinct()

    def state(frame: DataFrame) -> tuple:
        digest = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        return tuple(frame.agg(F.count("*"), digest).first())

    links = directed(edges.select("a", "b")).checkpoint()
    before = state(links)
    while before[0] > LINKS_A_TASK:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = directed(_stars(both.where("v > u"), both).unionAll(_self_links(both)))
        small = directed(_stars(large, large).unionAll(_self_links(large)))
        links = small.checkpoint()
        after = state(links)
        if after == before:
            break
        before = after
    if before[0] <= LINKS_A_TASK:
        return _finished(links)
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _self_links(nodes: DataFrame) -> DataFrame:
    """Each node's own link to the smallest of its neighbours."""
    return nodes.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("a"), F.col("m").alias("b"))
