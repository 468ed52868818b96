"""Subword segmentation in Spark SQL by finding a path through each word's lattice.

A word's substrings are joined to the piece table. The matches are the lattice edges, which are
grouped by word. A forward pass selects one edge per end position, and a second pass backtracks
through the selected edges from the end of the word.

Unigram models select the edge with the highest cumulative score (the Viterbi algorithm). BPE scores
are merge ranks and cannot be meaningfully summed, so BPE models select the edge that results from
applying the merges in order. This reproduces the token IDs the model was trained with.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.llm.piece_model import PieceModel
from tallyrisk.sources.tables import create_literal_df

# Both passes copy their accumulator at each step, so their cost is quadratic in word length.
MAX_WORD_LENGTH = 256
# Unigram models score an unknown character as the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

# Each edge is packed into one integer, so edges sort by end position and then by length. Values are
# (bit offset, bit width). The width of `id` also bounds the size of the broadcast piece table.
_BIT_FIELDS = {"id": (0, 20), "rank": (20, 20), "length": (40, 10), "end": (50, 10)}
_NO_MERGE_RANK = 2**20 - 1


def segment_words(
    words: DataFrame, model: PieceModel, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the token `ids` for each `word`, which must be normalised and 1 to 256 characters long.

    Rows must be unique on `word` and `keys`. If the input is already partitioned by these columns,
    for example after a groupBy, the edges are not shuffled.
    """
    spark = words.sparkSession
    max_piece_length = max(map(len, model.ids))
    substrings = (
        words.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn(
            "length",
            F.explode(F.sequence(F.lit(1), F.least("end", F.lit(max_piece_length)))),
        )
        .withColumn("piece", F.expr("substring(word, end - length + 1, length)"))
    )
    matches = substrings.join(
        F.broadcast(_piece_table(spark, model)), "piece", "left"
    ).filter(F.isnotnull("code") | (F.col("length") == 1))
    end_bits = F.shiftleft(F.col("end").cast("long"), _BIT_FIELDS["end"][0])
    unknown_code = _pack_fields(id=model.unknown_id, rank=_NO_MERGE_RANK, length=1)
    key = (end_bits + F.coalesce("code", F.lit(unknown_code))).alias("key")
    if model.is_unigram:
        score = F.coalesce("score", F.lit(min(model.scores.values()) - UNKNOWN_PENALTY))
        edge = F.struct(key, score.alias("score"))
        select_edges = _viterbi_edges
    else:
        child_keys = [
            (end_bits + F.col(side)).alias(side) for side in ("left", "right")
        ]
        edge = F.struct(key, *child_keys)
        select_edges = _bpe_merge_edges
    passthrough_cols = [name for name in words.columns if name not in ("word", *keys)]
    # Keep passthrough column values only on each word's first edge.
    lattices = (
        matches.withColumns(
            {name: F.when(F.col("end") == 1, F.col(name)) for name in passthrough_cols}
        )
        .withColumn("edge", F.explode(F.array(edge)))
        .groupBy("word", *keys)
        .agg(
            F.sort_array(F.collect_list("edge")).alias("edges"),
            *(F.first(name, ignorenulls=True).alias(name) for name in passthrough_cols),
        )
    )
    ids = _backtrack(select_edges(F.col("edges")), model)
    return lattices.select(*words.columns, ids.alias("ids"))


def _pack_fields(**fields: int) -> int:
    return sum(value << _BIT_FIELDS[name][0] for name, value in fields.items())


def _unpack_field(key: Column, name: str) -> Column:
    shift, width = _BIT_FIELDS[name]
    return F.shiftright(key, shift).bitwiseAND(2**width - 1).cast("int")


def _piece_table(spark: SparkSession, model: PieceModel) -> DataFrame:
    """Build a lookup of packed edges for each piece and its BPE children, relative to its end."""
    if max(model.ids.values()) >= _NO_MERGE_RANK:
        raise ValueError(f"a model may have up to {_NO_MERGE_RANK} pieces")
    if model.is_unigram:
        rows = [
            (p, _pack_fields(id=token_id, length=len(p)), model.scores[p])
            for p, token_id in model.ids.items()
        ]
        return create_literal_df(spark, rows, "piece string, code long, score double")
    ranks = {
        score: i
        for i, score in enumerate(sorted(set(model.scores.values()), reverse=True))
    }
    codes = {}
    for piece, token_id in model.ids.items():
        rank = ranks[model.scores[piece]] if len(piece) > 1 else _NO_MERGE_RANK
        codes[piece] = _pack_fields(id=token_id, rank=rank, length=len(piece))
    rows = [
        (piece, code, None, None) for piece, code in codes.items() if len(piece) == 1
    ]
    for piece, (left, right) in model.merges.items():
        rows.append(
            (
                piece,
                codes[piece],
                codes[left] - _pack_fields(end=len(right)),
                codes[right],
            )
        )
    return create_literal_df(
        spark, rows, "piece string, code long, left long, right long"
    )


def _viterbi_edges(edges: Column) -> Column:
    """Return the last edge of the best path to each end position, preferring longer edges on ties."""

    def relax_edge(best_paths: Column, edge: Column) -> Column:
        end = _unpack_field(edge["key"], "end")
        length = _unpack_field(edge["key"], "length")
        total_score = best_paths[end - length]["total"] + edge["score"]
        path = F.struct(edge["key"].alias("key"), total_score.alias("total"))
        is_best = (length == 1) | (total_score >= F.element_at(best_paths, -1)["total"])
        return F.when(
            is_best, F.concat(F.slice(best_paths, 1, end), F.array(path))
        ).otherwise(best_paths)

    initial_state = F.expr("array(struct(0, 0))").cast(
        "array<struct<key: long, total: double>>"
    )
    return F.aggregate(edges, initial_state, relax_edge)["key"]


def _bpe_merge_edges(edges: Column) -> Column:
    """Return the pieces that BPE forms at the end of each word prefix, in merge order.

    Single characters are always accepted. A longer piece is accepted if its right child is the
    latest piece at the same end position, and its left child was accepted and is not consumed by an
    earlier merge to its left. That competing merge is the entry after the left child. If there is
    no such merge, the entry is a single character, which has the lowest merge priority.
    """

    def apply_merge(accepted: Column, edge: Column) -> Column:
        competing_merge = accepted[F.array_position(accepted, edge["left"])]
        is_valid = F.isnull(edge["right"]) | (
            (F.element_at(accepted, -1) == edge["right"])
            & (
                competing_merge.bitwiseAND(rank_mask)
                > edge["key"].bitwiseAND(rank_mask)
            )
        )
        return F.when(is_valid, F.concat(accepted, F.array(edge["key"]))).otherwise(
            accepted
        )

    # The initial entry is a rank-0 sentinel that blocks any merge whose left child is missing.
    rank_mask = _pack_fields(rank=_NO_MERGE_RANK)
    return F.aggregate(edges, F.array(F.lit(0).cast("long")), apply_merge)


def _backtrack(edge_keys: Column, model: PieceModel) -> Column:
    """Return the token IDs along the selected path, using the last key at each end position."""

    def prepend_edge(path: Column, key: Column) -> Column:
        upper_bound = F.shiftleft(
            (_unpack_field(key, "end") - _unpack_field(key, "length") + 1).cast("long"),
            end_shift,
        )
        extended_path = F.struct(
            upper_bound.alias("below"),
            F.concat(get_token_ids(key), path["ids"]).alias("ids"),
        )
        return F.when((key < path["below"]) & (key > 0), extended_path).otherwise(path)

    def get_token_ids(key: Column) -> Column:
        token_id = _unpack_field(key, "id")
        if model.first_byte_id is None:
            return F.array(token_id)
        hex_digits = F.hex(F.substring("word", _unpack_field(key, "end"), 1))
        byte_ids = F.transform(
            F.regexp_extract_all(hex_digits, F.lit(".."), 0),
            lambda byte: F.conv(byte, 16, 10).cast("int") + model.first_byte_id,
        )
        return F.when(token_id == model.unknown_id, byte_ids).otherwise(
            F.array(token_id)
        )

    end_shift = _BIT_FIELDS["end"][0]
    empty_ids = F.array().cast("array<int>")
    initial_state = F.struct(F.lit(2**63 - 1).alias("below"), empty_ids.alias("ids"))
    return F.aggregate(F.reverse(edge_keys), initial_state, prepend_edge)["ids"]
