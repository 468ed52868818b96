"""Pack documents into training sequences using bounded-space online best-fit bin packing.

`tokenize_into_pieces` tokenizes documents and splits only those longer than a sequence.
`pack_pieces` assigns each piece a sequence and an offset, and `assemble_sequences` concatenates
their token IDs.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyrisk.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    map_batches,
    map_chunks,
    sanitize_text,
)
from tallyrisk.llm.tokenizing import worker_encoder
from tallyrisk.llm.words import from_bytes, lengths_to_offsets, concat_ranges

CAPACITY = 2048

_ID_BYTES = 4
_SEQUENCES_PER_SHARD = 2**32


class BestFitPacker:
    """Online best-fit bin packer with at most `max_open` bins open at a time.

    Free space is tracked in a bitset, where bit f is set if an open bin has f units free. An item's
    best fit is the lowest set bit at or above its length; the fullest bin is the lowest set bit.
    """

    def __init__(self, capacity: int, max_open: int) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._bins_by_free: dict[int, list[int]] = {}
        self._free_bits = self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the zero-based bin ID and the item's offset in it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit {self._capacity}"
            )
        if candidate_bits := self._free_bits >> length:
            free_space = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._started
            self._started += 1
            if length < free_space and self._open == self._max_open:
                self._take(_lowest_set_bit(self._free_bits))
        if length < free_space:
            self._bins_by_free.setdefault(free_space - length, []).append(bin_id)
            self._free_bits |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._free_bits ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def tokenize_into_pieces(
    documents: DataFrame, tokenizer: bytes, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize each row, append `end_id` and split the result into pieces of `capacity` tokens.

    Only a row's last piece may be shorter. `tokenizer` is the content of a `tokenizers` file.
    Returns `doc_id`, a zero-based `piece` index, the `start` offset in the document, `length` and
    `ids` as little-endian 32-bit integers. Null or empty text yields one piece containing only
    `end_id`. Duplicate rows and rows with null IDs are processed like any other.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    tokenize = partial(
        _tokenize_chunk,
        documents.sparkSession.sparkContext.broadcast(tokenizer),
        capacity,
        end_id,
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(texts, tokenize, schema, chunk_bytes=2 * CHUNK_BYTES)


def pack_pieces(
    pieces: DataFrame,
    expected_pieces: int,
    capacity: int = CAPACITY,
    max_open: int = 4096,
    shard_pieces: int = 16_384,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    Pieces are hash-partitioned into shards of about `shard_pieces`, each with its own
    `BestFitPacker`. A shard is processed in waves, each sorted by descending length and small
    enough that bins holding long pieces stay open for the short ones. `expected_pieces` only sizes
    the shards and waves, so an estimate is sufficient. The result is independent of the input
    partitioning, so task retries are deterministic.
    """
    n_shards = max(1, math.ceil(expected_pieces / shard_pieces))
    n_waves = max(1, math.ceil(expected_pieces / n_shards / (2 * max_open)))
    hash_bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards * n_waves))
    rows = pieces.drop("sequence_id", "offset").select(
        (hash_bucket % n_shards).alias("shard"),
        hash_bucket.alias("wave"),
        F.struct("*").alias("row"),
    )
    sorted_rows = rows.repartition("shard").sortWithinPartitions(
        "shard", "wave", F.desc("row.length"), "row.doc_id", "row.piece"
    )
    schema = (
        StructType([rows.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_pieces = map_batches(
        sorted_rows, partial(_pack_batches, capacity, max_open), schema
    )
    return packed_pieces.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each sequence's concatenated `ids`, `length`, and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            "length",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _tokenize_chunk(
    tokenizer: Broadcast, capacity: int, end_id: int, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    ids, offsets = worker_encoder(tokenizer.value).encode(chunk["text"])
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // capacity)
    row_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(token_counts[row_indices] - piece_indices * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": from_bytes(
                ids, lengths_to_offsets(lengths) * _ID_BYTES, pa.binary()
            ),
        }
    )


def _pack_batches(capacity: int, max_open: int, batches: Batches) -> Batches:
    current_shard, packer = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        lengths = batch["row"].field("length").to_numpy().tolist()
        for shard, length in zip(
            batch["shard"].to_numpy().tolist(), lengths, strict=True
        ):
            if shard != current_shard:
                current_shard = shard
                packer = BestFitPacker(capacity, max_open)
            bin_id, offset = packer.place(length)
            sequence_ids.append(shard * _SEQUENCES_PER_SHARD + bin_id)
            offsets.append(offset)
        assignment_cols = [
            pa.array(values, pa.int64()) for values in (sequence_ids, offsets)
        ]
        yield pa.record_batch(
            [batch["row"], *assignment_cols], ["row", "sequence_id", "offset"]
        )
