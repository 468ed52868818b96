"""Near-duplicate detection using Order MinHash candidates, verified by banded alignment.

Each text is represented as a sequence of word shingles. If an alignment matches m shingles between
texts of a and b shingles, their similarity is m / (a + b - m), an order-aware Jaccard similarity.
A duplicate class is a connected component of the edges at or above the threshold.

1. Identical texts are collapsed into one node, and each node is sketched.
2. Nodes that share a sketch value form a bucket. Each bucket's best-connected node is its hub, and
   all buckets with the same hub form a candidate group. Candidate pairs are never materialised.
3. Each group is verified in bounded-size blocks that all include the hub. This resolves small
   groups, and groups of highly similar texts of any size, in linear time.
4. A second pass compares nodes not connected to the hub against the other blocks, so no candidate
   is missed. Nodes with too many unshared shingles to reach the threshold are pruned first. Only
   this step can be quadratic, in the number of group members that fall just below the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.llm.components import connected_components
from tallyrisk.llm.corpus import (
    select_kept_documents,
    text_or_empty,
    release_unused_resources,
    shuffle_partitions,
)
from tallyrisk.llm.order_minhash import (
    has_common_subsequence,
    label_occurrences,
    sketch,
)
from tallyrisk.llm.tasks import Batches, chunks, map_batches, map_chunks, sanitize_text
from tallyrisk.llm.words import lengths_to_offsets, parent_indices, shingles
from tallyrisk.operators.frames import alias_columns
from tallyrisk.operators.joins import lookup_join
from tallyrisk.sources.workspace import materialise, materialise_as_parquet


@dataclass(frozen=True)
class NearDedupPolicy:
    """Similarity and block size settings for near-duplicate detection.

    A pair at the threshold is missed by all sketches with a probability of about
    `(1 - threshold ** sample) ** sketches`, or three in a million by default. The block sizes bound
    per-task memory and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketches: int = 24
    sample: int = 4
    block_shingles: int = 2**18
    block_texts: int = 512

    def needed(self, combined_sizes: np.ndarray) -> np.ndarray:
        """Return the matches needed to reach the threshold, given each pair's total shingle count."""
        return np.ceil(
            combined_sizes * self.threshold / (1 + self.threshold) - 1e-9
        ).astype(np.int64)


class _TileMember(NamedTuple):
    """A node in one tile of a candidate group. Nodes with the same `root` are already connected."""

    hub: int
    tile: int
    node: int
    root: int
    shingles: np.ndarray
    labelled: np.ndarray


def near_duplicate_classes(
    documents: DataFrame, policy: NearDedupPolicy = NearDedupPolicy()
) -> DataFrame:
    """Cluster near-duplicate documents into classes and flag the one to keep in each.

    Returns `doc_id`, `class_id`, `kept`, `text_hash` and `n_rows` per document. `class_id` is the
    smallest ID in the class (nulls last), and that document is kept. Words are split on whitespace
    and lowercased. Texts shorter than one shingle match only equal texts; null, empty and blank
    texts are considered equal. Rows with the same ID and text are treated as one document and
    counted in `n_rows`.
    """
    texts = documents.select(*alias_columns(**_document_key(), text=sanitize_text()))
    schema = (
        "doc_id long, text_hash long, wording string, size long, buckets array<long>"
    )
    sketches = materialise(
        map_chunks(texts, partial(_compute_sketches, policy), schema)
    )
    doc_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    nodes = materialise(
        sketches.groupBy("wording", "size")
        .agg(
            *alias_columns(
                first=F.min(doc_key), buckets=F.first("buckets"), copies=F.count("*")
            )
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = connected_components(_find_similarity_edges(nodes, texts, policy))
    # A singleton is its own representative, so only documents with duplicates need a lookup.
    duplicate_nodes = materialise(
        nodes.join(components, "node", "left")
        .where("component IS NOT NULL OR copies > 1")
        .select("wording", "first", F.coalesce("component", "node").alias("component"))
    )
    release_unused_resources(documents.sparkSession)
    representatives = duplicate_nodes.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    classes = lookup_join(duplicate_nodes, representatives, "component").select(
        "wording", "leader"
    )
    row_counts = sketches.groupBy("doc_id", "text_hash", "wording").agg(
        F.count("*").alias("n_rows")
    )
    representative = F.coalesce("leader", doc_key)
    result_cols = alias_columns(
        class_id=representative["doc_id"], kept=representative == doc_key
    )
    with_classes = lookup_join(row_counts, classes, "wording", "left")
    return with_classes.select("doc_id", *result_cols, "text_hash", "n_rows")


def drop_near_duplicates(
    documents: DataFrame, policy: NearDedupPolicy = NearDedupPolicy()
) -> DataFrame:
    """Return one row per class from `near_duplicate_classes`, with all its columns."""
    return select_kept_documents(
        documents, near_duplicate_classes(documents, policy), _document_key()
    )


def _document_key() -> dict[str, Column]:
    return {
        "doc_id": F.col("doc_id").cast("long"),
        "text_hash": F.xxhash64(text_or_empty()),
    }


def _compute_sketches(policy: NearDedupPolicy, chunk: pa.RecordBatch) -> pa.RecordBatch:
    hashes, offsets = shingles(chunk["text"], policy.shingle_words)
    buckets = sketch(hashes, offsets, policy.sketches, policy.sample).ravel()
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "wording": [
                xxhash.xxh3_128_hexdigest(doc_hashes)
                for doc_hashes in np.split(hashes, offsets[1:-1])
            ],
            "size": np.diff(offsets),
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(offsets)) * policy.sketches, buckets
            ),
        }
    )


def _find_similarity_edges(
    nodes: DataFrame, texts: DataFrame, policy: NearDedupPolicy
) -> DataFrame:
    """Return enough verified edges (`a`, `b`) to connect all similar nodes that share a bucket."""
    weight = F.greatest(
        F.col("size") / policy.block_shingles, F.lit(1 / policy.block_texts)
    )
    members = materialise(_build_candidate_groups(nodes).withColumn("weight", weight))
    large_groups = materialise(
        members.groupBy("hub")
        .agg(_block_count(F.col("weight")).alias("blocks"))
        .where("blocks > 1")
    )
    release_unused_resources(nodes.sparkSession)
    candidate_keys = (
        nodes.join(members, "node", "left_semi")
        .select("node", "first.*")
        .drop("unnamed")
    )
    candidate_texts = (
        lookup_join(texts, candidate_keys, ["doc_id", "text_hash"])
        .select("node", "text")
        .distinct()
    )
    node_texts = materialise_as_parquet(candidate_texts, "near-copies")

    n_blocks = F.coalesce("blocks", F.lit(1))
    hub_tiles = F.when(F.expr("node = hub"), F.sequence(F.lit(0), n_blocks - 1))
    tile_assignments = lookup_join(members, large_groups, "hub", "left").withColumns(
        {
            "tile": F.explode(hub_tiles.otherwise(F.array(_assign_block(n_blocks)))),
            "root": F.col("node"),
        }
    )
    edges = _verify_candidates(tile_assignments, node_texts, policy)
    if not large_groups.isEmpty():
        candidates = lookup_join(members, large_groups, "hub", "left_semi")
        candidates = candidates.join(edges, ["hub", "node"], "left")
        candidates = materialise(
            candidates.withColumn("root", F.coalesce("root", "node"))
        )
        eligible = candidates.join(
            _find_low_overlap_nodes(candidates, node_texts, policy), "node", "left_anti"
        )
        edges = edges.unionByName(
            _verify_candidates(
                _build_second_pass_tiles(materialise(eligible)), node_texts, policy
            )
        )
    return edges.selectExpr("node AS a", "root AS b")


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return `hub`, `node` and `size` for the members of every shared bucket."""
    entries = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().where("count > 1")
    node_connectivity = materialise(
        lookup_join(entries, shared_buckets, "bucket")
        .groupBy("node", "size")
        .agg(F.sum("count").alias("reach"), F.collect_list("bucket").alias("buckets"))
    )
    entries = node_connectivity.withColumn("bucket", F.explode("buckets")).drop(
        "buckets"
    )
    hubs = entries.groupBy("bucket").agg(
        F.max(F.struct("reach", "node"))["node"].alias("hub")
    )
    return lookup_join(entries, hubs, "bucket").select("hub", "node", "size").distinct()


def _block_count(weight: Column) -> Column:
    return F.least(F.ceil(F.coalesce(F.sum(weight), F.lit(0))), F.count(weight))


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _build_second_pass_tiles(candidates: DataFrame) -> DataFrame:
    """Build two-block tiles that pair nodes not connected to the hub with all other group members."""
    is_unlinked = F.expr("root != hub")
    n_unlinked_blocks = F.col("apart")
    n_linked_blocks = F.col("joined")
    block_counts = candidates.groupBy("hub").agg(
        _block_count(F.when(is_unlinked, F.col("weight"))).alias("apart"),
        _block_count(F.when(~is_unlinked, F.col("weight"))).alias("joined"),
    )
    block_id = F.when(is_unlinked, _assign_block(n_unlinked_blocks)).otherwise(
        n_unlinked_blocks + _assign_block(n_linked_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_unlinked, n_unlinked_blocks + n_linked_blocks).otherwise(
            n_unlinked_blocks
        )
        - 1,
    )
    return (
        lookup_join(candidates, block_counts.where(n_unlinked_blocks > 0), "hub")
        .withColumns({"own": block_id, "other": F.explode(paired_blocks)})
        .withColumn(
            "tile",
            F.least("own", "other") * (n_unlinked_blocks + n_linked_blocks)
            + F.greatest("own", "other"),
        )
    )


def _find_low_overlap_nodes(
    candidates: DataFrame, node_texts: DataFrame, policy: NearDedupPolicy
) -> DataFrame:
    """Return nodes that share too few shingles with all other candidates to match any of them.

    This prunes texts that became candidates only through a common passage. Shingles are
    deduplicated within each chunk, then compared in hash partitions of about one block each.
    """
    sizes = candidates.select("node", "size").distinct()
    n_partitions = 1 + sizes.agg(F.sum("size")).first()[0] // policy.block_shingles
    partitioned = map_chunks(
        node_texts.join(sizes, "node", "left_semi"),
        partial(_partition_shingles, policy, n_partitions),
        "part long, shingles array<long>, holders array<long>",
    )
    counts = partitioned.groupBy("part").applyInArrow(
        _count_unshared_shingles, "node long, unshared long"
    )
    unshared = (
        counts.groupBy("node")
        .agg(F.sum("unshared").alias("unshared"))
        .join(sizes, "node")
    )
    return unshared.where(F.expr("(size - unshared) / size") < policy.threshold - 1e-9)


def _find_exclusive_owners(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes and the node that owns each, or -1 for shared hashes."""
    unique_hashes, first_indices, counts = np.unique(
        hashes, return_index=True, return_counts=True
    )
    return unique_hashes, np.where(counts == 1, owners[first_indices], -1)


def _partition_shingles(
    policy: NearDedupPolicy, parts: int, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    hashes, offsets = shingles(chunk["text"], policy.shingle_words)
    labelled = label_occurrences(hashes, offsets).view(np.int64)
    unique_hashes, owners = _find_exclusive_owners(
        labelled, chunk["node"].to_numpy()[parent_indices(offsets)]
    )
    order = np.argsort(unique_hashes % parts)
    partition_ids, counts = np.unique(unique_hashes % parts, return_counts=True)
    list_arrays = [
        pa.ListArray.from_arrays(lengths_to_offsets(counts), v[order])
        for v in (unique_hashes, owners)
    ]
    return pa.record_batch(
        [partition_ids, *list_arrays], ["part", "shingles", "holders"]
    )


def _count_unshared_shingles(part: pa.Table) -> pa.Table:
    columns = (
        part[name].combine_chunks().flatten().to_numpy()
        for name in ("shingles", "holders")
    )
    _, owners = _find_exclusive_owners(*columns)
    nodes, counts = np.unique(owners[owners >= 0], return_counts=True)
    return pa.table({"node": nodes, "unshared": counts})


def _verify_candidates(
    tile_assignments: DataFrame, node_texts: DataFrame, policy: NearDedupPolicy
) -> DataFrame:
    """Link similar nodes in each tile and return `hub`, `node` and `root` where the root changed."""
    release_unused_resources(tile_assignments.sparkSession)
    tiles = (
        tile_assignments.select("hub", "tile", "node", "root")
        .join(node_texts, "node")
        .repartition(shuffle_partitions(tile_assignments.sparkSession), "hub", "tile")
        .sortWithinPartitions("hub", "tile", F.expr("root != hub"), "node")
    )
    edges = map_batches(
        tiles, partial(_link_tiles, policy), "hub long, node long, root long"
    )
    return materialise(edges)


def _iter_tile_members(
    policy: NearDedupPolicy, batches: Batches
) -> Iterator[_TileMember]:
    for chunk in chunks(batches):
        hashes, offsets = shingles(chunk["text"], policy.shingle_words)
        id_cols = (
            chunk[name].to_numpy().tolist() for name in ("hub", "tile", "node", "root")
        )
        shingle_cols = (
            np.split(v, offsets[1:-1])
            for v in (hashes, label_occurrences(hashes, offsets))
        )
        yield from map(_TileMember, *id_cols, *shingle_cols)


def _link_tiles(policy: NearDedupPolicy, batches: Batches) -> Batches:
    tiles = groupby(
        _iter_tile_members(policy, batches), lambda member: (member.hub, member.tile)
    )
    edges = (edge for _, members in tiles for edge in _link_tile(policy, list(members)))
    for edge_batch in batched(edges, 10_000):
        yield pa.record_batch(
            list(np.array(edge_batch, np.int64).T.copy()), ["hub", "node", "root"]
        )


def _link_tile(
    policy: NearDedupPolicy, members: list[_TileMember]
) -> list[tuple[int, int, int]]:
    """Link each member to similar earlier members. Members rooted at the hub must come first.

    The number of shared labelled shingles is an upper bound on alignment matches, so a pair is
    aligned only if it can reach the threshold and is not already connected.
    """
    hub = members[0].hub
    roots = np.array([member.root for member in members])
    sizes = np.array([len(member.shingles) for member in members])
    offsets = lengths_to_offsets(sizes)
    codes, unique_hashes = pd.factorize(
        np.concatenate([member.labelled for member in members])
    )
    for i in range(max(1, np.count_nonzero(roots == hub)), len(members)):
        in_current = np.zeros(len(unique_hashes), bool)
        in_current[codes[offsets[i] : offsets[i + 1]]] = True
        overlaps = np.add.reduceat(
            in_current[codes[: offsets[i]]], offsets[:i], dtype=np.int32
        )
        min_matches = policy.needed(sizes[:i] + sizes[i])
        for j in np.flatnonzero(overlaps >= min_matches).tolist():
            if roots[j] != roots[i] and has_common_subsequence(
                members[j].shingles, members[i].shingles, int(min_matches[j])
            ):
                new_root, old_root = sorted(
                    roots[[j, i]], key=lambda root: (root != hub, root)
                )
                roots[roots == old_root] = new_root
    member_roots = zip(members, roots.tolist(), strict=True)
    return [
        (hub, member.node, root) for member, root in member_roots if root != member.root
    ]
