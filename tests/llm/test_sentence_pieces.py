"""Tests for lattice encoding and decoding, checked against the SentencePiece library."""

import random

import pytest
from pyspark.errors import PySparkException
from sentencepiece import SentencePieceProcessor

from tallyrisk.llm.piece_lattice import segment_words
from tallyrisk.llm.piece_model import load_piece_model
from tallyrisk.llm.sentence_pieces import decode_ids, encode_documents
from tallyrisk.llm.tokenizing import read_tokenizer_file
from tallyrisk.sources.tables import create_literal_df
from tests.llm.support import VOCABULARY, documents, generate_text
from tests.support import assert_same_rows, to_tuples

# Appending these bytes to a model file sets its type to unigram without changing pieces or scores.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def definition(spark):
    return read_tokenizer_file(spark, "piece_bpe_32k.model")


@pytest.mark.parametrize("max_common_words", [0, 200])
def test_encoding_matches_sentencepiece_and_round_trips(
    spark, definition, max_common_words
):
    rng = random.Random(0)
    model = load_piece_model(definition)
    pieces = [piece.replace("▁", " ") for piece in model.ids]
    texts = [generate_text(rng) for _ in range(50)]
    texts += ["".join(rng.choices(pieces, k=80)) for _ in range(100)]
    texts += [
        "".join(rng.choices("aaelnnst  .-=*\n\x00é𝔘😀", k=200)) for _ in range(100)
    ]
    texts += [f"{char * n}a{char * n}" for char in " a-." for n in range(50)]
    texts += [
        None,
        "",
        "<s> <unk> <0x41>",
        "a" * 100_000,
        " " * 1000,
        generate_text(rng, 3000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0]), (0, "another text")]

    docs_df = documents(spark, rows)
    encoded_df = encode_documents(docs_df, model, ("doc_id",), max_common_words)
    processor = SentencePieceProcessor(model_proto=definition)
    expected = [
        (doc_id, processor.encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert_same_rows(encoded_df.withColumn("text", decode_ids("ids", model)), expected)


def test_unigram_model_selects_highest_scoring_path(spark, definition):
    model = load_piece_model(definition + UNIGRAM_MODEL_TYPE_BYTES)
    words_df = create_literal_df(
        spark, [(word,) for word in {*VOCABULARY, "a𝔘b"}], "word string"
    )
    processor = SentencePieceProcessor(model_proto=model.definition)

    def score_path(ids: list[int]) -> float:
        return sum(map(processor.get_score, ids))

    assert model.is_unigram and not load_piece_model(definition).is_unigram
    for word, ids in to_tuples(segment_words(words_df, model)):
        assert processor.decode(ids) == word and score_path(ids) == score_path(
            model.encode_word(word)
        )


def test_decoding_skips_control_tokens_and_replaces_invalid_bytes(spark, definition):
    processor = SentencePieceProcessor(model_proto=definition)
    model = load_piece_model(definition)
    sequences = [
        [1, *processor.encode("so"), 2],
        [*processor.encode("a"), 0, 3 + 0xFF],
        [],
    ]
    df = create_literal_df(
        spark, [(ids,) for ids in [*sequences, None, [None]]], "ids array<int>"
    )
    expected = [(text,) for text in [*processor.decode(sequences), "", ""]]
    assert to_tuples(df.select(decode_ids("ids", model))) == expected


@pytest.mark.parametrize("number", [-1, 32_000])
def test_decoding_out_of_range_id_raises(spark, definition, number):
    df = create_literal_df(spark, [([5, number],)], "ids array<int>")
    with pytest.raises(PySparkException, match=f"no piece {number}"):
        df.select(
            decode_ids("ids", load_piece_model(definition)).alias("text")
        ).collect()
