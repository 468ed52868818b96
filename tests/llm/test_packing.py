"""Test tokenization, chunking and best-fit sequence packing."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyrisk.llm import tokenizing
from tallyrisk.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from tallyrisk.sources.tables import create_literal_df
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, to_tuples

CHARACTERS = "aZéßİΣǅ 9.,!'-\n\t\x0b\x1c\x85\xa0\u0301\u2003😀«_"
FRAGMENTS = [*CHARACTERS, "'s", "The", "<|endoftext|>", "</w>"]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return tokenizing.read_tokenizer_file(spark, "word_bpe_49k.json")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder_and_library(spark, request):
    tokenizer_json = tokenizing.read_tokenizer_file(spark, request.param)
    return tokenizing.Encoder(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_token_ids_match_reference_tokenizer(encoder_and_library, texts):
    encoder, reference = encoder_and_library
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "MAX_CACHE_BYTES", 2000)
        ids, offsets = encoder.encode(pa.array(texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_best_fit_matches_linear_search_of_open_bins(lengths, max_open):
    packer = BestFitPacker(12, max_open)
    open_loads = []
    bin_loads = {}
    for length in lengths:
        best_fit_load = max(
            (load for load in open_loads if load + length <= 12), default=0
        )
        if best_fit_load:
            open_loads.remove(best_fit_load)
        elif length < 12 and len(open_loads) == max_open:
            open_loads.remove(max(open_loads))
        if best_fit_load + length < 12:
            open_loads.append(best_fit_load + length)
        bin_id, offset = packer.place(length)
        assert offset == best_fit_load == bin_loads.get(bin_id, 0)
        bin_loads[bin_id] = offset + length


def test_sequences_preserve_all_tokens_including_edge_cases(spark, tokenizer):
    rng = random.Random(0)
    reference = Tokenizer.from_buffer(tokenizer)
    rows = [(n, generate_text(rng, 1 + n % 3)) for n in range(60)]
    rows += [
        (60, None),
        (61, ""),
        (62, "a " * 63),
        (63, "a " * 64),
        (None, "b"),
        rows[0],
    ]
    rows.append((64, generate_text(rng, 3000)))
    expected = []
    for doc_id, text in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, n // 64, n, ids[n : n + 64]) for n in range(0, len(ids), 64)
        ]

    pieces = tokenize_into_pieces(documents(spark, rows), tokenizer, 64)
    packed_df = pack_pieces(pieces, len(rows), 64, max_open=4, shard_pieces=30)
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequence_rows
    }
    actual = [
        (
            *row[:3],
            sequences[row.sequence_id][row.offset : row.offset + row.length].tolist(),
        )
        for row in packed_df.collect()
    ]
    assert_same_rows(actual, expected)
    assert max(map(len, sequences.values())) == 64


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    lengths = [min(2048, 1 + int(rng.lognormvariate(6.3, 0.9))) for _ in range(20_000)]
    rows = [(n, 0, length) for n, length in enumerate(lengths)]
    pieces = create_literal_df(spark, rows, "doc_id long, piece int, length long")
    baseline, actual = (
        sorted(to_tuples(pack_pieces(pieces.repartition(n), len(rows)))) for n in (1, 5)
    )
    assert baseline == actual
    assert len({row[3] for row in baseline}) < 1.002 * sum(lengths) / 2048


def test_empty_input_produces_no_sequences(spark, tokenizer):
    assert pack_pieces(
        tokenize_into_pieces(documents(spark, []), tokenizer), 0
    ).isEmpty()
