"""Tokenization with a `tokenizers` file, caching ids per word when that gives identical results."""

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyrisk.llm.words import Words, lookup_indices
from tallyrisk.sources.files import Location

# Size limit for each worker's cache of encoded words.
MAX_CACHE_BYTES = 48 * 2**20

# Exclusive upper bound of the Latin letter code points.
_LATIN_END = 0x250
_IDS = pa.list_(pa.uint32())
_MARKS = ".,;:!?#$%&*"
_PROBE = f"  Déjà{_MARKS} it's 12.5%\tof\n\nthe  Über-text, e\u0301 \u0301x\x0b\x0c\r\n's ! ! "


def read_tokenizer_file(
    spark: SparkSession, name: str, folder: str | None = None
) -> bytes:
    """Read a vocabulary file from any Spark-readable directory, defaulting to `TOKENIZER_DIR`."""
    path = f"{folder or os.environ['TOKENIZER_DIR']}/{name}"
    return Location(
        spark, path if ":" in path else f"file:{os.path.abspath(path)}"
    ).read()


class Encoder:
    """Encodes texts without special tokens, truncation or padding.

    Tokenizers that use an end-of-word suffix and discard whitespace encode each word independently
    of its context. For these, ids are cached per worker and only uncached words are encoded.
    """

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS)
        steps = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        self._by_word = (
            bool(getattr(self._model, "end_of_word_suffix", "")) and None not in steps
        )
        if self._by_word:
            self._spellings = self._plain_letters()
            self._plain = re.compile(
                f"([{''.join(map(chr, self._spellings))}]+)([{_MARKS}]*)"
            )
            per_word_ids = [
                i for word in _PROBE.split() for i in self._encode_word(word)
            ]
            self._by_word = [per_word_ids] == self._encode([_PROBE]).to_pylist()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets delimiting each text."""
        if not self._by_word:
            ids = self._encode(texts.to_pylist())
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        words = Words.split(texts)
        return words.expand(self._recall(words.vocabulary.cast(pa.string())))

    def _recall(self, vocabulary: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            n_retained = len(self._words) // 2
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        cache_indices = lookup_indices(vocabulary, self._words)
        misses = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_ids = pa.array(
            [self._encode_word(w) for w in misses.to_numpy(zero_copy_only=False)], _IDS
        )
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _encode_word(self, word: str) -> list[int]:
        """Encode a single word.

        Latin letters with optional trailing punctuation go directly to the model (4x faster).
        """
        if not (match := self._plain.fullmatch(word)):
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        parts = match[1].translate(self._spellings), match[2]
        return [
            token.id for part in parts if part for token in self._model.tokenize(part)
        ]

    def _plain_letters(self) -> dict[int, str]:
        """Map Latin letter code points to their normalized form, skipping any that split a word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        probes = {
            code: pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(f"a{chr(code)}a")
            )
            for code in range(_LATIN_END)
            if chr(code).isalpha()
        }
        return {
            code: parts[0][0][1:-1] for code, parts in probes.items() if len(parts) == 1
        }

    def _encode(self, texts: list[str]) -> pa.ListArray:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return pa.array(ids, _IDS)


@lru_cache(maxsize=1)
def worker_encoder(definition: bytes) -> Encoder:
    """Return this worker's encoder, cached across tasks.

    Tokenizer parallelism is disabled by default so that each task uses only its own core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
