"""Distributed SentencePiece encoding and decoding of documents.

Distinct words are segmented by `piece_lattice`. Token ids for the most frequent words are broadcast
to avoid shuffling hot keys. Token ids for all other words are joined back to their documents.
"""

import json
from base64 import b64encode
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyrisk.llm.corpus import evaluate_once, text_or_empty, shuffle_partitions
from tallyrisk.llm.piece_lattice import MAX_WORD_LENGTH, segment_words
from tallyrisk.llm.piece_model import PieceModel
from tallyrisk.llm.tasks import CHUNK_BYTES, map_chunks, sanitize_text
from tallyrisk.llm.words import (
    Words,
    lengths_to_offsets,
    parent_indices,
    lookup_indices,
)
from tallyrisk.sources.workspace import materialise

# Only words up to this size are broadcast, which also bounds the broadcast size in bytes.
MAX_COMMON_BYTES = 32
# Occurrences of a non-broadcast word are aggregated over at most this many input partitions at once.
PARTITIONS_PER_GROUP = 64

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def encode_documents(
    documents: DataFrame,
    model: PieceModel,
    keep: tuple[str, ...] = ("doc_id",),
    max_common_words: int = 500_000,
) -> DataFrame:
    """Return the `keep` columns and token `ids` for each row. Null or empty text yields no ids.

    `max_common_words` limits the broadcast size and does not affect the result. Runs of more than
    256 characters with no split point fall back to the SentencePiece library.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("key"),
        F.struct(*keep).alias("row"),
        sanitize_text().cast("binary").alias("text"),
    )
    n_partitions = shuffle_partitions(spark)
    common_words = _find_common_words(texts, model, max_common_words).repartition(
        n_partitions, "word"
    )
    common_ids = segment_words(common_words, model).toArrow().combine_chunks()
    common = spark.sparkContext.broadcast(common_ids)
    occurrences = (
        map_chunks(
            texts, partial(_extract_rare_words, model, common), "key long, word string"
        )
        .withColumn("group", F.floor(F.spark_partition_id() / PARTITIONS_PER_GROUP))
        .repartition(n_partitions, "word", "group")
        .groupBy("word", "group")
        .agg(F.collect_set("key").alias("keys"))
    )
    # A word can be rebuilt from its ids, so only shuffle it when they include the unknown piece.
    word_if_unknown = F.when(F.array_contains("ids", model.unknown_id), F.col("word"))
    rare_df = (
        segment_words(occurrences, model, ["group"])
        .select(F.explode("keys").alias("key"), word_if_unknown.alias("word"), "ids")
        .repartition(n_partitions, "key")
        .groupBy("key")
        .agg(F.collect_set(F.struct("word", "ids")).alias("rare"))
    )
    joined_df = map_chunks(texts, _compress_texts, texts.schema).join(
        rare_df.hint("merge"), "key", "left"
    )
    schema = StructType([texts.schema["row"], *StructType.fromDDL("ids array<int>")])
    assemble = partial(_assemble_token_ids, model, common)
    return map_chunks(joined_df, assemble, schema, chunk_bytes=CHUNK_BYTES // 2).select(
        "row.*", "ids"
    )


def decode_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text. Control pieces, null ids and null arrays decode to empty strings.

    Inverts `encode_documents` up to the model's normalization, which treats "▁" as a space.
    Byte pieces that are not valid UTF-8 become U+FFFD, and out-of-range ids raise an error.
    The vocabulary is a constant array in the query plan, so decoding needs no Python worker.
    """
    surfaces_json = json.dumps(
        [b64encode(surface).decode() for surface in model.surfaces.to_pylist()]
    )
    surfaces = F.from_json(F.lit(surfaces_json), "array<binary>").cast("array<string>")

    def decode_piece(piece_id: Column) -> Column:
        range_error = F.raise_error(
            F.format_string("the model has no piece %d", piece_id)
        )
        return F.coalesce(
            F.get(surfaces, piece_id), F.when(F.isnotnull(piece_id), range_error)
        )

    def strip_leading_space(text: Column) -> Column:
        return F.when(text.startswith(" "), F.substr(text, F.lit(2))).otherwise(text)

    text = F.make_valid_utf8(
        text_or_empty(F.array_join(F.transform(ids, decode_piece), ""))
    )
    return (
        evaluate_once(text, strip_leading_space) if model.adds_leading_space else text
    )


def _words(model: PieceModel, texts: pa.Array) -> Words:
    return model.words(texts.to_numpy(zero_copy_only=False).tolist())


def _find_common_words(
    texts: DataFrame, model: PieceModel, max_words: int
) -> DataFrame:
    """Return up to `max_words` of the most repeated words, using a histogram to avoid a sort."""

    def count_repeats(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = _words(model, chunk["text"])
        counts = np.bincount(words.codes) - 1
        return pa.record_batch({"word": words.vocabulary, "repeats": counts}).filter(
            counts > 0
        )

    binned_words = materialise(
        map_chunks(
            texts,
            count_repeats,
            "word string, repeats long",
            chunk_bytes=4 * CHUNK_BYTES,
        )
        .filter(F.octet_length("word") <= MAX_COMMON_BYTES)
        .groupBy("word")
        .agg(F.floor(4 * F.log2(F.sum("repeats"))).alias("grade"))
    )
    histogram = dict(
        sorted(binned_words.groupBy("grade").count().collect(), reverse=True)
    )
    cumulative_counts = zip(histogram, accumulate(histogram.values()), strict=True)
    top_bins = [bin_id for bin_id, total in cumulative_counts if total <= max_words]
    return binned_words.filter(F.col("grade").isin(top_bins)).select("word")


def _extract_rare_words(
    model: PieceModel, common: Broadcast, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    words = _words(model, chunk["text"])
    within_limit = pc.utf8_length(words.vocabulary).to_numpy() <= MAX_WORD_LENGTH
    is_rare = (
        within_limit & (lookup_indices(words.vocabulary, common.value["word"]) < 0)
    )[words.codes]
    pairs = np.unique(
        parent_indices(words.offsets)[is_rare] << 32 | words.codes[is_rare]
    )
    rows, codes = np.divmod(pairs, 2**32)
    return pa.record_batch(
        {"key": chunk["key"].take(rows), "word": words.vocabulary.take(codes)}
    )


def _compress_texts(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Compress texts with zstd. They dominate the shuffle, whose own codec compresses far less."""
    texts = chunk["text"].to_numpy(zero_copy_only=False)
    compressed = pa.array(
        map(zstandard.ZstdCompressor(level=6).compress, texts), pa.binary()
    )
    return chunk.drop_columns("text").append_column("text", compressed)


def _assemble_token_ids(
    model: PieceModel, common: Broadcast, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    compressed = chunk["text"].to_numpy(zero_copy_only=False)
    words = model.words(list(map(zstandard.ZstdDecompressor().decompress, compressed)))
    rare_entries = chunk["rare"].flatten()
    long_words = words.vocabulary.filter(
        pc.greater(pc.utf8_length(words.vocabulary), MAX_WORD_LENGTH)
    )
    common_indices = lookup_indices(words.vocabulary, common.value["word"])
    common_entries = common.value.take(common_indices[common_indices >= 0])
    rare_words = pc.coalesce(
        rare_entries.field("word"), model.spell(rare_entries.field("ids"))
    )
    known_words = pa.concat_arrays(
        [*common_entries["word"].chunks, rare_words, long_words]
    )
    long_ids = pa.array(map(model.encode_word, long_words.to_pylist()), _TOKEN_IDS_TYPE)
    parts = [*common_entries["ids"].chunks, rare_entries.field("ids"), long_ids]
    known_ids = pa.concat_arrays([part.cast(_TOKEN_IDS_TYPE) for part in parts])
    ids, offsets = words.expand(
        known_ids.take(lookup_indices(words.vocabulary, known_words))
    )
    if model.first_byte_id is None:
        ids, offsets = _merge_unknowns(ids, offsets, model.unknown_id)
    return pa.record_batch(
        {"row": chunk["row"], "ids": pa.ListArray.from_arrays(offsets, ids)}
    )


def _merge_unknowns(
    ids: np.ndarray, offsets: np.ndarray, unknown_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive unknown ids within each text, for models without byte fallback."""
    starts_run = (np.diff(ids, prepend=-1) != 0) | (
        np.diff(parent_indices(offsets), prepend=-1) != 0
    )
    keep_mask = (ids != unknown_id) | starts_run
    return ids[keep_mask], lengths_to_offsets(keep_mask)[offsets]
