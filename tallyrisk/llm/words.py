"""Vectorised tokenisation and hashing for batches of texts, using flat arrays.

`offsets` marks the text boundaries in a flat array: text i spans `offsets[i]:offsets[i + 1]`.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Constants from the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens: `codes` index a `vocabulary`, so each distinct word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of the tokens of all texts."""
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into tokens on ASCII whitespace."""
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        return cls.of(
            parts.values.filter(is_word),
            lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
        )

    def expand(self, values_by_word: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Map each token to its list of values, and return the flattened values and per-text offsets."""
        expanded = values_by_word.take(self.codes)
        return expanded.values.to_numpy(), expanded.offsets.to_numpy()[
            self.offsets
        ].astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive slices to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each element of a flat array belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from a buffer and its byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    values = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return values.cast(pa.binary()).view(data_type)


def lookup_indices(vocabulary: pa.Array, table: pa.Array) -> np.ndarray:
    """Return each word's index in a much larger table, or -1 if absent. The words must be distinct."""
    matches = pc.index_in(table, value_set=vocabulary).fill_null(-1).to_numpy()
    matched_rows = np.flatnonzero(matches >= 0)
    indices = np.full(len(vocabulary), -1)
    indices[matches[matched_rows]] = matched_rows
    return indices


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across machines."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64) + _GOLDEN
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` elements starting at each index, truncated at the array end."""
    windows = hashes.copy()
    for shift in range(1, width):
        windows *= _GOLDEN
        windows[:-shift] += hashes[shift:]
    return mix64(windows)


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return case-insensitive hashes of all `width`-word shingles, and per-text offsets.

    A text with fewer than `width` words, including an empty one, produces a single padded shingle.
    """
    words = Words.split(texts)
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
    starts = padded_offsets[:-1]
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(starts, word_counts)] = hash_strings(
        pc.utf8_lower(words.vocabulary)
    )[words.codes]
    n_shingles = np.maximum(word_counts - width + 1, 1)
    return window_hashes(padded, width)[
        concat_ranges(starts, n_shingles)
    ], lengths_to_offsets(n_shingles)
