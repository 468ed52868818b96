"""Detect toxic passages as the maximal-scoring segments of a text.

Each word is scored by its log-odds of coming from a toxic rather than a clean document. A few words
score high and the rest slightly below zero, so a toxic passage is a segment with a high sum,
regardless of the length of the surrounding text. The Ruzzo-Tompa algorithm (1999) finds all such
segments in linear time. In clean text their scores follow an extreme-value distribution (Karlin and
Altschul, 1990), which gives p-values adjusted for text length.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.llm.corpus import labelled_sample
from tallyrisk.llm.tasks import apply_chunked_udf, map_chunks, sanitize_text
from tallyrisk.llm.words import (
    Words,
    from_bytes,
    mix64,
    parent_indices,
    shingles,
    to_bytes,
)
from tallyrisk.sources.workspace import materialise

# Words too rare to score individually are grouped by a prefix of this length.
STEM_LETTERS = 5
# A term must be at least e times as common in toxic documents to enter the lexicon.
MIN_LOG_ODDS = 1.0
# Upper-tail fraction of the clean examples used to fit the extreme-value distribution.
TAIL_SHARE = 0.05

_STEM_MARK = "*"
_SEPARATORS = string.whitespace + string.punctuation
_UNICODE_PUNCTUATION = "«»„“”‘’¿¡…–—"
_WORD = re.compile(f"[^{re.escape(_SEPARATORS)}]+")
_SEPARATOR_TO_SPACE = np.array(
    [32 if chr(byte) in _SEPARATORS else byte for byte in range(256)], np.uint8
)
_FAMILY_HASHES, _FAMILY_SHINGLE = 8, 5

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_ASSESSMENT_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "n_words": pa.int64(),
        "peak": pa.float64(),
        "passages": pa.list_(_PASSAGE_TYPE),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of toxic `terms` and their `log_odds`, with `background` log-odds for other words.

    A clean text of n words is expected to contain `(1 + rate * n) * exp(-s)` segments scoring at
    least s. `significance` is the p-value at which a passage is reported and a text scores 0.5.
    """

    terms: tuple[str, ...]
    log_odds: tuple[float, ...]
    background: float
    rate: float
    significance: float = 0.01

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of `score` (0 to 1), `n_words`, `peak` (top segment score) and `passages`.

        Passages are the significant segments, as end-exclusive code point ranges. A text with no
        toxic terms, including a null or empty one, scores 0.
        """
        return apply_chunked_udf(self._assess, _ASSESSMENT_TYPE, sanitize_text(text))

    def _assess(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        scores = self._word_scores(words.vocabulary)[words.codes]
        scored_texts = zip(texts, np.split(scores, words.offsets[1:-1]), strict=True)
        return pa.array(
            [self._assess_text(*pair) for pair in scored_texts], _ASSESSMENT_TYPE
        )

    def _word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        terms = pa.array(self.terms, pa.string())
        prefixes = pc.utf8_slice_codeunits(vocabulary, 0, STEM_LETTERS)
        stems = pc.binary_join_element_wise(prefixes, _STEM_MARK, "")
        indices = pc.coalesce(pc.index_in(vocabulary, terms), pc.index_in(stems, terms))
        return np.array([*self.log_odds, self.background])[
            indices.fill_null(-1).to_numpy()
        ]

    def _assess_text(self, text: pa.Scalar, scores: np.ndarray) -> dict:
        segments = maximal_segments(scores)
        if not segments:
            return {"score": 0.0, "n_words": len(scores), "peak": 0.0, "passages": []}
        length_penalty = math.log1p(self.rate * len(scores))
        threshold = -math.log(self.significance)
        significant = [
            segment for segment in segments if segment[2] - length_penalty >= threshold
        ]
        spans = (
            [word.span() for word in _WORD.finditer(text.as_py())]
            if significant
            else []
        )
        surprisal = _joint_surprisal(
            [total - length_penalty for _, _, total in segments]
        )
        return {
            "score": 1 / (1 + math.exp(threshold - surprisal)),
            "n_words": len(scores),
            "peak": max(total for _, _, total in segments),
            "passages": [
                (
                    spans[first][0],
                    spans[last][1],
                    total,
                    -math.expm1(-math.exp(length_penalty - total)),
                )
                for first, last, total in significant
            ],
        }


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 40_000,
    max_terms: int = 100_000,
    prior: float = 0.5,
    significance: float = 0.01,
) -> ToxicityModel:
    """Fit the lexicon and its extreme-value distribution on a `labelled_sample` of the documents.

    Near-duplicate documents are removed, and each word is counted once per document. `prior` is the
    Dirichlet pseudo-count per term, split between the two classes in proportion to their size.
    The model keeps the `max_terms` most significant terms. If either class has no examples, the
    model is empty and flags nothing.
    """
    sample = labelled_sample(documents, labels, label_col, max_examples)
    examples = _deduplicate_examples(
        materialise(sample.withColumn("text", sanitize_text()))
    )
    counts = materialise(
        map_chunks(examples, _count_words, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic_total, clean_total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    lexicon = []
    if toxic_total and clean_total:
        lexicon = _build_lexicon(
            counts, toxic_total, clean_total, prior, examples.count()
        ).take(max_terms)
    if not lexicon:
        return ToxicityModel((), (), 0.0, 0.0, significance)
    toxic_oov_rate = (toxic_total - sum(row.toxic for row in lexicon) + prior) / (
        toxic_total + prior
    )
    clean_oov_rate = (clean_total - sum(row.clean for row in lexicon) + prior) / (
        clean_total + prior
    )
    model = ToxicityModel(
        terms=tuple(row.term for row in lexicon),
        log_odds=tuple(row.log_odds for row in lexicon),
        background=math.log(toxic_oov_rate / clean_oov_rate),
        rate=1 - toxic_oov_rate,
        significance=significance,
    )
    return _calibrate(model, examples.filter("label = 0"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep rows scoring below 0.5, preserving all columns. Rows are scored independently."""
    return documents.filter(model.assess()["score"] < 0.5)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (first index, last index, sum) for each maximal-scoring segment, from left to right.

    Only positive scores can begin or end a segment, so the scan skips the rest.
    """
    indices = np.flatnonzero(scores > 0)
    if not len(indices):
        return []
    cumsum = np.concatenate([[0.0], np.cumsum(scores)])
    candidates = zip(
        indices.tolist(),
        cumsum[indices].tolist(),
        cumsum[indices + 1].tolist(),
        strict=True,
    )
    # Each entry holds a segment's first and last index, the cumulative sums before and after it,
    # and a pointer to the nearest earlier entry that starts from a lower cumulative sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for index, low, high in candidates:
        first, prev = index, len(stack) - 1
        while True:
            while prev >= 0 and stack[prev][2] >= low:
                prev = stack[prev][4]
            if prev < 0 or stack[prev][3] >= high:
                break
            merge_from = prev
            first, _, low, _, prev = stack[merge_from]
            del stack[merge_from:]
        stack.append((first, index, low, high, prev))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


def _joint_surprisal(surprisals: Sequence[float]) -> float:
    """Return the negative log of a bound on the probability of these segment scores in clean text.

    The number of segments reaching a given score is Poisson-distributed. Takes the maximum over the
    top n segments for every n, with a one-bit penalty per additional segment.
    """
    ranked = enumerate(sorted(surprisals, reverse=True), start=1)
    return max(
        n * surprisal + math.lgamma(n + 1) - (n - 1) * math.log(2)
        for n, surprisal in ranked
    )


def _tokenize(texts: pa.Array) -> Words:
    data, offsets = to_bytes(texts)
    words = Words.split(from_bytes(_SEPARATOR_TO_SPACE[data], offsets, pa.string()))
    normalised = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), _UNICODE_PUNCTUATION
    ).dictionary_encode()
    return Words(
        normalised.dictionary, normalised.indices.to_numpy()[words.codes], words.offsets
    )


def _count_words(examples: pa.RecordBatch) -> pa.RecordBatch:
    words = _tokenize(examples["text"])
    size = len(words.vocabulary)
    doc_idx, codes = np.divmod(
        np.unique(parent_indices(words.offsets) * size + words.codes), max(size, 1)
    )
    is_toxic = examples["label"].to_numpy()[doc_idx] == 1
    toxic, clean = (
        np.bincount(codes[mask], minlength=size) for mask in (is_toxic, ~is_toxic)
    )
    return pa.record_batch({"term": words.vocabulary, "toxic": toxic, "clean": clean})


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates, keeping examples with the lowest `doc_id` in most of their MinHash buckets.

    Otherwise every rare word in a heavily duplicated toxic document would look toxic.
    """

    def compute_minhashes(chunk: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = shingles(chunk["text"], _FAMILY_SHINGLE)
        minhashes = [
            np.minimum.reduceat(mix64(hashes + n), offsets[:-1])
            for n in range(_FAMILY_HASHES)
        ]
        rows = chunk.select(["doc_id", "label"]).take(
            np.tile(range(len(chunk)), _FAMILY_HASHES)
        )
        return rows.append_column(
            "family", pa.array(np.concatenate(minhashes).view(np.int64))
        )

    buckets = map_chunks(
        examples, compute_minhashes, "doc_id long, label int, family long"
    )
    min_doc_ids = buckets.groupBy("label", "family").agg(
        F.min("doc_id").alias("doc_id")
    )
    canonical_ids = (
        min_doc_ids.groupBy("doc_id")
        .count()
        .filter(F.col("count") > _FAMILY_HASHES * 2 / 3)
    )
    return examples.join(F.broadcast(materialise(canonical_ids)), "doc_id", "left_semi")


def _build_lexicon(
    counts: DataFrame, n_toxic: int, n_clean: int, prior: float, examples: int
) -> DataFrame:
    """Select toxic words, and toxic stems of the remaining words, with a likelihood-ratio test."""
    class_shares = {
        "toxic": n_toxic / (n_toxic + n_clean),
        "clean": n_clean / (n_toxic + n_clean),
    }
    rates = {name: F.col(name) / share for name, share in class_shares.items()}
    log_odds = F.log((rates["toxic"] + prior) / (rates["clean"] + prior))
    log_likelihood_ratio = sum(
        F.coalesce(F.col(name) * F.log(rate / F.expr("toxic + clean")), F.lit(0.0))
        for name, rate in rates.items()
    )
    is_toxic = (log_odds >= MIN_LOG_ODDS) & (log_likelihood_ratio >= math.log(examples))
    stem = F.concat(F.substring("term", 1, STEM_LETTERS), F.lit(_STEM_MARK))
    pooled = counts.groupBy(
        F.when(is_toxic, F.col("term")).otherwise(stem).alias("term")
    ).agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    return (
        pooled.filter(is_toxic)
        .withColumn("log_odds", log_odds)
        .orderBy(log_likelihood_ratio.desc(), "term")
    )


def _calibrate(model: ToxicityModel, clean_examples: DataFrame) -> ToxicityModel:
    """Increase `rate` if clean texts have a heavier tail than word independence would predict."""
    peaks = clean_examples.select(model.assess().alias("found")).select(
        "found.peak", "found.n_words"
    )
    implied_rate = F.try_divide(TAIL_SHARE * F.exp("peak") - 1, F.col("n_words"))
    observed_rate = peaks.agg(F.percentile(implied_rate, 1 - TAIL_SHARE)).first()[0]
    return replace(model, rate=min(max(model.rate, observed_rate or 0.0), 1.0))
