"""Exact deduplication by block naming (Karp, Miller and Rosenberg, 1972), entirely in Spark SQL.

Texts are split into fixed-size blocks, and the distinct blocks are sorted and assigned IDs (the
`name` column). Adjacent pairs of IDs are then assigned IDs in the same way, level by level, until
each text has a single content ID. Two texts share a content ID only if they are byte-identical, so
hash collisions cannot cause false matches.

The text is shuffled once, after map-side deduplication of blocks. Later stages shuffle only IDs,
and a text of n blocks takes log2(n) levels.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.llm.corpus import select_kept_documents, evaluate_once, text_or_empty
from tallyrisk.operators.frames import alias_columns, union_all
from tallyrisk.operators.joins import lookup_join
from tallyrisk.sources.workspace import materialise

BLOCK_BYTES = 8192

_DOCUMENT = ("doc_id", "text_sha256")
_NO_NAME = -1


def duplicate_groups(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents with identical text and flag the one to keep in each group.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `n_rows` per document.
    The largest ID in each group is kept, with null IDs ordered first. Null text is treated as
    empty. Rows with the same ID and text are treated as one document and counted in `n_rows`.
    """
    content_ids = _reduce_to_content_ids(
        _assign_block_ids(_split_into_blocks(documents, block_bytes))
    )
    groups = content_ids.groupBy("level", "name").agg(
        F.max("doc_id").alias("largest"), F.count("*").alias("size")
    )
    with_groups = lookup_join(
        content_ids, groups.filter("size > 1"), ["level", "name"], "left"
    )
    keep_id = F.coalesce("largest", "doc_id")
    group_size = F.coalesce("size", F.lit(1))
    result_cols = alias_columns(
        keep_id=keep_id, group_size=group_size, kept=keep_id.eqNullSafe(F.col("doc_id"))
    )
    return with_groups.select("doc_id", *result_cols, "text_sha256", "n_rows")


def drop_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per distinct text, as selected by `duplicate_groups`, with all its columns."""
    return select_kept_documents(
        documents, duplicate_groups(documents, block_bytes), _document_key()
    )


def _document_key() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id"), "text_sha256": F.sha2(text_or_empty(), 256)}


def _split_into_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Return each `block` with its zero-based index (`place`) and its text's `last` block index."""
    last_index = (
        F.greatest(F.octet_length(text_or_empty()) - 1, F.lit(0)) / block_bytes
    ).cast("int")
    texts = documents.select(*alias_columns(**_document_key(), last=last_index), "text")

    def split_bytes(data: Column) -> Column:
        indices = F.sequence(F.lit(0), "last")
        return F.transform(
            indices, lambda i: F.substring(data, i * block_bytes + 1, block_bytes)
        )

    blocks = F.posexplode_outer(
        evaluate_once(text_or_empty().cast("binary"), split_bytes)
    )
    return texts.select(*_DOCUMENT, "last", blocks.alias("place", "block"))


def _assign_key_ids(rows: DataFrame, *keys: str) -> DataFrame:
    """Sort the distinct keys within partitions and assign each a unique ID in `name`."""
    sorted_keys = rows.select(*keys).distinct().sortWithinPartitions(*keys)
    return sorted_keys.withColumn("name", F.monotonically_increasing_id())


def _handle(block: str) -> Column:
    return F.xxhash64(block)


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Replace each block with its ID (`name`).

    The join key is a short hash (`handle`), which avoids shuffling the text again. Hash collisions
    are detected among the distinct blocks, and colliding blocks are joined on content instead.
    """
    block_ids = materialise(
        _assign_key_ids(blocks, "block").select(
            _handle("block").alias("handle"), "name"
        )
    )
    collisions = (
        block_ids.groupBy("handle").count().filter("count > 1").select("handle")
    )
    hashed_blocks = blocks.withColumn("handle", _handle("block"))
    positions = materialise(hashed_blocks.drop("block"))
    if collisions.isEmpty():
        return lookup_join(positions, block_ids, "handle")
    matched_by_hash = lookup_join(
        positions, block_ids.join(collisions, "handle", "left_anti"), "handle"
    )
    colliding_blocks = materialise(
        lookup_join(hashed_blocks, collisions, "handle", "left_semi")
    )
    fallback_ids = _assign_key_ids(colliding_blocks, "block").withColumn(
        "name", _NO_NAME - 1 - F.col("name")
    )
    return matched_by_hash.unionByName(
        colliding_blocks.join(materialise(fallback_ids), "block").drop("block")
    )


def _reduce_to_content_ids(names: DataFrame) -> DataFrame:
    """Reduce each document's block IDs pairwise, returning the final ID (`name`) and its `level`."""
    is_left = F.col("place") % 2 == 0
    names = names.withColumn("n_rows", F.lit(1))
    results = []
    for level in count(1):
        parent_cols = alias_columns(
            last=F.shiftright("last", 1), place=F.shiftright("place", 1)
        )
        pairs = materialise(
            names.groupBy(*_DOCUMENT, *parent_cols).agg(
                F.max(F.when(is_left, F.col("name"))).alias("left"),
                F.coalesce(
                    F.max(F.when(~is_left, F.col("name"))), F.lit(_NO_NAME)
                ).alias("right"),
                F.sum(F.when(is_left, F.col("n_rows"))).alias("n_rows"),
            )
        )
        names = lookup_join(
            pairs, _assign_key_ids(pairs, "left", "right"), ["left", "right"]
        )
        completed = names.filter("last = 0").withColumn("level", F.lit(level))
        results.append(completed.select(*_DOCUMENT, "n_rows", "level", "name"))
        if pairs.filter("last > 0").isEmpty():
            return materialise(union_all(results))
        names = names.filter("last > 0")
