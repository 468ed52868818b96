"""Order MinHash sketches (Marçais et al., 2019) and banded alignment to verify candidates."""

import numpy as np

from tallyrisk.llm.words import mix64, parent_indices

_POSITION_MASK = np.uint64(2**32 - 1)


def label_occurrences(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its zero-based occurrence number within its text."""
    keys = shingles + mix64(parent_indices(offsets))
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    rank = np.arange(len(keys))
    is_first = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
    occurrence = np.empty(len(keys), np.uint64)
    occurrence[order] = rank - np.maximum.accumulate(np.where(is_first, rank, 0))
    return mix64(shingles + occurrence)


def sketch(
    shingles: np.ndarray, offsets: np.ndarray, n_sketches: int, sample_size: int
) -> np.ndarray:
    """Compute a row of `n_sketches` Order MinHash values per text.

    Each value encodes the `sample_size` smallest labelled shingles under one hash function, in
    text order. Two texts share a value only if they have those shingles in the same order, which
    at similarity s has a probability of about s ** sample_size.
    """
    labelled = label_occurrences(shingles, offsets)
    positions = np.arange(len(shingles), dtype=np.uint64)
    result = np.empty((len(offsets) - 1, n_sketches), np.uint64)
    for i, multiplier in enumerate(mix64(np.arange(n_sketches)) | np.uint64(1)):
        # Pack the hash into the high 32 bits and the position into the low 32, so min returns both.
        keys = labelled * multiplier
        keys &= ~_POSITION_MASK
        keys |= positions
        min_positions = []
        for _ in range(sample_size):
            min_positions.append(
                np.minimum.reduceat(keys, offsets[:-1]) & _POSITION_MASK
            )
            keys[min_positions[-1]] |= ~_POSITION_MASK
        result[:, i] = multiplier
        for position in np.sort(min_positions, axis=0):
            result[:, i] = mix64(result[:, i] + shingles[position])
    return result.view(np.int64)


def has_common_subsequence(
    first: np.ndarray, second: np.ndarray, min_length: int
) -> bool:
    """Return whether two sequences have a common subsequence of at least `min_length` items.

    Such an alignment skips a bounded number of items in each sequence, so it stays within a band
    around the diagonal. The band is stored as a bit vector and updated one row at a time
    (Hyyrö, 2004). A cleared bit indicates a match.
    """
    max_skips_first = len(first) - min_length
    max_skips_second = len(second) - min_length
    if min(max_skips_first, max_skips_second) < 0:
        return False
    width = max_skips_first + max_skips_second + 1
    columns = first.tolist()
    high_bit = 1 << (width - 1)
    band_mask = (1 << width) - 1
    # Map each item to the bitmask of its columns in the band and the row of its last update.
    masks: dict[int, tuple[int, int]] = {}
    band, n_matches = band_mask, 0
    for row, item in enumerate([None] * max_skips_first + second.tolist()):
        if row < len(columns):
            bits, last_row = masks.get(columns[row], (0, row))
            masks[columns[row]] = (bits >> (row - last_row) | high_bit, row)
        if (
            0 <= (expired := row - width) < len(columns)
            and masks[columns[expired]][1] == expired
        ):
            del masks[columns[expired]]
        n_matches += ~band & 1
        band = band >> 1 | high_bit
        if entry := masks.get(item):
            match_bits = band & (entry[0] >> (row - entry[1]))
            band = ((band + match_bits) | (band - match_bits)) & band_mask
    return n_matches + width - band.bit_count() >= min_length
