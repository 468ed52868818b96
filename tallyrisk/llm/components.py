"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.llm.corpus import release_unused_resources
from tallyrisk.llm.tasks import Batches, map_batches
from tallyrisk.sources.workspace import materialise

# The task count scales down as the graph shrinks, to a minimum of one per core.
LINKS_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for each `node` connected to another by an `a`-`b` edge.

    Each iteration draws a new random ordering and maps every node to the minimum of itself and its
    neighbours. The graph shrinks by a constant factor, so even a long chain takes O(log n)
    iterations. Neighbours are aggregated before the shuffle, and both sides of each join are
    materialised so that adaptive query execution can split skewed, high-degree nodes.

    Once at most `LINKS_PER_TASK` edges remain, a single task finishes the job. More iterations
    would move almost no data, but each would retain several shuffles' plans and tasks in memory.
    """
    spark = edges.sparkSession
    edges = materialise(_normalize_edges(edges))
    mappings = []
    while (num_edges := edges.count()) > LINKS_PER_TASK:
        release_unused_resources(spark)
        num_partitions = max(
            spark.sparkContext.defaultParallelism, num_edges // LINKS_PER_TASK
        )
        seed = F.lit(len(mappings))
        min_node = F.least(
            *(F.struct(F.xxhash64(col, seed), F.col(col).alias("to")) for col in "ab")
        )
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_node.alias("by")
        )
        mapping = endpoints.groupBy("node").agg(F.min("by")["to"].alias("component"))
        mapping = materialise(mapping.coalesce(num_partitions))
        relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges = _normalize_edges(relabelled.selectExpr("new_a AS a", "new_b AS b"))
        edges = materialise(edges.coalesce(num_partitions))
        mappings.append(mapping)
    labels = map_batches(
        edges.coalesce(1), _label_with_union_find, "node long, component long"
    )
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _label_with_union_find(batches: Batches) -> Batches:
    """Label each component with its smallest node, using union-find with path halving."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for edge in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    if nodes := list(parents):
        yield pa.record_batch({"node": nodes, "component": list(map(find_root, nodes))})


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return ordered.distinct()
