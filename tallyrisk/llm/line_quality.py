"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

A line's score depends on its own shape features, those of adjacent lines and, through the CRF
transitions, all other lines. A document's score is the expected fraction of its characters that
are in good lines. There are no lexical features, so a model transfers to other languages.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.llm.corpus import labelled_sample
from tallyrisk.llm.crf import LinearChainCRF, fit_crf
from tallyrisk.llm.tasks import apply_chunked_udf, sanitize_text
from tallyrisk.llm.words import (
    Words,
    mix64,
    lengths_to_offsets,
    parent_indices,
    window_hashes,
)
from tallyrisk.sources.workspace import materialise

# All but the last four features are averaged over a line's words.
FEATURES = (
    "log_word_length",
    "plain_word",
    "upper_case",
    "title_case",
    "has_digit",
    "has_symbol",
    "exclaims",
    "ends_sentence",
    "repeats_previous_word",
    "repeats_earlier_phrase",
    "last_word_ends_sentence",
    "repeats_earlier_line",
    "log_words",
    "log_characters",
)
# Concatenated training documents are split into chains of this many lines.
TRAINING_CHAIN_LENGTH = 64

_PROSE_PUNCTUATION = ".,;:?!\"'()«»„“”‘’¿¡…"
_ASSESSMENT_TYPE = pa.struct(
    {"score": pa.float64(), "line_scores": pa.list_(pa.float64())}
)


@dataclass(frozen=True)
class _LineFeatures:
    """Line features for a batch of texts. `features` and `lengths` exclude lines with no words."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    has_word: np.ndarray
    all_offsets: np.ndarray


@dataclass(frozen=True)
class LineQualityModel:
    """A linear-chain CRF over `FEATURES`, standardised by `centre` and `spread`."""

    centre: np.ndarray
    spread: np.ndarray
    chain: LinearChainCRF

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of `score` (0 to 1) and `line_scores`, the probability each line is good.

        Text is split on line feeds. Lines with no words get a null score and zero weight. Texts
        with no words, including nulls, score 0. Each row is scored independently.
        """
        return apply_chunked_udf(self._assess, _ASSESSMENT_TYPE, sanitize_text(text))

    def _assess(self, texts: pa.Array) -> pa.Array:
        lines = _extract_line_features(texts)
        inputs = _add_context_features(
            (lines.features - self.centre) / self.spread, lines.offsets
        )
        good_probs = self.chain.marginals(inputs, lines.offsets)
        text_indices = parent_indices(lines.offsets)
        char_counts = np.maximum(
            np.bincount(text_indices, lines.lengths, len(texts)), 1
        )
        scores = (
            np.bincount(text_indices, lines.lengths * good_probs, len(texts))
            / char_counts
        )
        flat_scores = np.zeros(len(lines.has_word))
        flat_scores[lines.has_word] = good_probs
        line_scores = pa.ListArray.from_arrays(
            lines.all_offsets, pa.array(flat_scores, mask=~lines.has_word)
        )
        return pa.StructArray.from_arrays(
            [pa.array(scores), line_scores], type=_ASSESSMENT_TYPE
        )


def fit_line_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 6_000,
    max_lines: int = 100_000,
    penalty: float = 1.0,
) -> LineQualityModel:
    """Fit a model on whole documents from `labelled_sample`, up to `max_lines` lines in total.

    Each line inherits its document's label (1 for good). The CRF is trained on the documents both
    individually and concatenated in random order, so that it learns transitions between good and
    bad text. With no training examples, every line scores 0.5.
    """
    n_features = len(FEATURES)
    features = apply_chunked_udf(
        _extract_flat_features, pa.list_(pa.float32()), sanitize_text()
    )
    features_df = materialise(
        labelled_sample(documents, labels, label, max_examples)
        .select(
            F.xxhash64("doc_id", "label").alias("turn"),
            "label",
            features.alias("features"),
        )
        .withColumn("lines", (F.size("features") / n_features).cast("long"))
    )
    cumulative_lines = F.sum("lines").over(Window.orderBy("turn"))
    running_totals = features_df.where(F.col("lines") <= max_lines).select(
        "turn", cumulative_lines.alias("so_far")
    )
    selected = F.broadcast(running_totals.where(F.col("so_far") <= max_lines))
    examples = features_df.join(selected, "turn", "left_semi").toArrow().sort_by("turn")

    rows = (
        pc.list_flatten(examples["features"])
        .to_numpy()
        .astype(float)
        .reshape(-1, n_features)
    )
    if not len(rows):
        return LineQualityModel(
            np.zeros(n_features),
            np.ones(n_features),
            LinearChainCRF(np.zeros(3 * n_features + 1), 0),
        )
    line_labels = np.repeat(examples["label"].to_numpy(), examples["lines"].to_numpy())
    mean = rows.mean(axis=0)
    std = np.maximum(rows.std(axis=0), 0.1)
    doc_offsets = lengths_to_offsets(examples["lines"].to_numpy())
    concat_offsets = np.append(
        np.arange(0, len(rows), TRAINING_CHAIN_LENGTH), len(rows)
    )
    offsets = np.union1d(doc_offsets, len(rows) + concat_offsets)
    inputs = _add_context_features(np.tile((rows - mean) / std, (2, 1)), offsets)
    crf = fit_crf(inputs, np.tile(line_labels, 2), offsets, penalty)
    return LineQualityModel(mean, std, crf)


def _extract_flat_features(texts: pa.Array) -> pa.Array:
    lines = _extract_line_features(texts)
    values = lines.features.astype(np.float32).ravel()
    return pa.ListArray.from_arrays(lines.offsets * len(FEATURES), values)


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    all_lines = pc.split_pattern(texts, "\n")
    words = Words.split(all_lines.values)
    all_offsets = all_lines.offsets.to_numpy()
    has_word = np.diff(words.offsets) > 0
    starts = words.offsets[:-1][has_word]
    word_counts = np.diff(words.offsets)[has_word]
    lines = all_lines.values.filter(has_word)
    offsets = lengths_to_offsets(has_word)[all_offsets]
    lengths = pc.utf8_length(lines).to_numpy()

    shapes = [shape[words.codes] for shape in _word_shapes(words.vocabulary)]
    word_keys = parent_indices(words.offsets[all_offsets]) << 32 | words.codes
    repeat_flags = [
        np.diff(word_keys, prepend=-1) == 0,
        _is_duplicate(window_hashes(mix64(word_keys), 3)),
    ]
    means = [
        np.add.reduceat(values, starts, dtype=float) / word_counts
        for values in shapes + repeat_flags
    ]
    ends_sentence = shapes[FEATURES.index("ends_sentence")][starts + word_counts - 1]
    is_duplicate_line = _is_duplicate(
        parent_indices(offsets) << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    features = np.column_stack(
        [*means, ends_sentence, is_duplicate_line, np.log(word_counts), np.log(lengths)]
    )
    return _LineFeatures(features, lengths, offsets, has_word, all_offsets)


def _word_shapes(vocabulary: pa.Array) -> list[np.ndarray]:
    trimmed = pc.utf8_trim(vocabulary, _PROSE_PUNCTUATION)
    shapes = [
        pc.ln(pc.utf8_length(vocabulary)),
        pc.utf8_is_alpha(trimmed),
        pc.utf8_is_upper(trimmed),
        pc.utf8_is_title(trimmed),
        pc.match_substring_regex(trimmed, r"\d"),
        pc.match_substring_regex(trimmed, r"[^\pL\pM\pN'’.-]"),
        pc.ends_with(vocabulary, "!"),
        pc.or_(pc.ends_with(vocabulary, "."), pc.ends_with(vocabulary, "?")),
    ]
    return [shape.to_numpy(zero_copy_only=False) for shape in shapes]


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    return pd.Series(keys).duplicated().to_numpy()


def _add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Stack a bias term with the features of the current, previous and next lines.

    At chain boundaries, the missing neighbour is padded with the current line's features.
    """
    line_indices = np.arange(len(features))
    chain_indices = parent_indices(offsets)
    prev_indices = np.maximum(line_indices - 1, offsets[chain_indices])
    next_indices = np.minimum(line_indices + 1, offsets[chain_indices + 1] - 1)
    return np.column_stack(
        [
            np.ones(len(features)),
            features,
            features[prev_indices],
            features[next_indices],
        ]
    )
