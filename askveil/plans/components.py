"""Compute connected components by randomized contraction.

Implements Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE
2020). In each iteration every node merges into the lowest-ranked node in its neighbourhood, under
a new pseudo-random ranking. The graph shrinks by a constant factor per iteration, whether it is a
long chain or a large star, so the iteration count is logarithmic and each is cheaper than the last.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    ifnull,
    least,
    lit,
    struct,
    xxhash64,
)

from askveil.plans.joins import join_lookup
from askveil.plans.staging import materialize


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("one", "other").alias("one"), greatest("one", "other").alias(
        "other"
    )
    return materialize(edges.filter("one <> other").select(*endpoints).distinct())


def _rank(node: str, iteration: int) -> Column:
    # The first iteration uses the nodes' natural order, which immediately resolves the common
    # case of star graphs centred on their lowest node.
    return xxhash64(lit(iteration), node) if iteration else lit(0)


def _merges(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours."""
    src, dst = (
        struct(_rank(endpoint, iteration).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("one", "other")
    )
    candidates = edges.select(
        explode(array("one", "other")).alias("node"), least(src, dst).alias("offer")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))
    )


def _relabel_nodes(
    rows: DataFrame, column: str, labels: DataFrame, salt: str
) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``, if it has one."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_name"))
    joined = join_lookup(rows, lookup, [column], "left", salt=salt)
    return joined.withColumn(column, ifnull("_name", column)).drop("_name")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with their connected component.

    Args:
        edges: Rows with the endpoints ``one`` and ``other``, of any orderable type.

    Returns:
        ``node`` and ``component`` for every node that is linked to another. The label is one of
        the component's nodes.
    """
    remaining = _normalize_edges(edges)
    history = []
    for iteration in count():
        merges = _merges(remaining, iteration)
        history.append(merges)
        src_relabelled = _relabel_nodes(remaining, "one", merges, salt="other")
        remaining = _normalize_edges(
            _relabel_nodes(src_relabelled, "other", merges, salt="one")
        )
        if remaining.isEmpty():
            break

    # Propagate labels back from the smallest graph, so each iteration's nodes are processed once.
    labels = history.pop()
    for merges in reversed(history):
        labels = _relabel_nodes(merges, "component", labels, salt="node")
    return materialize(labels.select("node", "component"))
