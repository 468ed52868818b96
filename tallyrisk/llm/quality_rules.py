"""Document quality filtering with interpretable rules over text statistics, all in Spark SQL.

Two fixed rules reject documents that are too short or too repetitive. A decision list learned from
labelled documents classifies the rest. The rules are applied in one projection without a shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.llm.corpus import labelled_sample, evaluate_once, text_or_empty
from tallyrisk.llm.decision_lists import Rule, first_matching_rule, learn_rules
from tallyrisk.operators.frames import alias_columns, with_computed

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Features available to learned rules in addition to `n_words`, as (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_statistics(
    documents: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns, `COUNTS`, `RATIOS` and `base_failed` for each row.

    `word_chars` counts the code points in words. `n_dup_lines` counts non-blank lines that
    duplicate an earlier line. `n_repeat_words` counts the words covered by a repeated trigram.
    All statistics are 0 for null or empty text, and a ratio is 0 when its denominator is 0.
    """
    texts = documents.select(*keep, text_or_empty().alias("text"))
    counts = evaluate_once(
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), _compute_text_counts
    )
    counts_df = with_computed(texts, "counts", counts).select(*keep, "counts.*")
    ratios = {
        name: F.col(num) / F.greatest(den, F.lit(1))
        for name, (num, den) in RATIOS.items()
    }
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return counts_df.select(
        *keep, *COUNTS, *alias_columns(**ratios, base_failed=failed)
    )


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 6_000,
) -> list[Rule]:
    """Learn rules that reject label 0 from the `labelled_sample` rows that pass the fixed rules.

    Returns no rules unless both labels are present in those rows.
    """
    features = ["n_words", *RATIOS]
    sample = labelled_sample(documents, labels, label_col, max_examples)
    training_df = text_statistics(sample, ["doc_id", "label"]).filter("NOT base_failed")
    rows = sorted(training_df.select("doc_id", "label", *features).collect())
    examples = np.array(
        [tuple(row[2:]) for row in rows], [(name, float) for name in features]
    )
    return learn_rules(examples, np.array([row.label == 0 for row in rows], bool))


def apply_quality_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's `text_statistics`, first matching learned `rule` and `kept` flag.

    Duplicate rows and rows with null ids are evaluated like any other row.
    """
    evaluated_df = text_statistics(documents).withColumn(
        "rule", first_matching_rule(rules)
    )
    return evaluated_df.withColumn("kept", ~F.col("base_failed") & F.isnull("rule"))


def _compute_text_counts(words: Column) -> Column:
    text = F.col("text")

    def count_matching_chars(pattern: str) -> Column:
        return F.length(F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), ""))

    def build_counts(lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matching_chars(SYMBOL_PATTERN),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": count_matching_chars(r"\p{Lu}+"),
            "n_digits": count_matching_chars("[0-9]+"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return evaluate_once(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        build_counts,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent: O(n log n) per text."""
    n_ngrams = F.size(words) - REPEAT_WINDOW + 1

    def build_ngram(start: Column) -> Column:
        phrase = F.concat_ws(" ", *(words[start + n] for n in range(REPEAT_WINDOW)))
        return F.struct(phrase.alias("phrase"), start.alias("place"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def get_word_positions(i: Column) -> Column:
            starts = (sorted_ngrams[i - 1]["place"], sorted_ngrams[i]["place"])
            return F.array(
                *(start + n for start in starts for n in range(REPEAT_WINDOW))
            )

        dup_indices = F.filter(
            F.sequence(F.lit(1), n_ngrams - 1),
            lambda i: sorted_ngrams[i]["phrase"] == sorted_ngrams[i - 1]["phrase"],
        )
        return F.size(
            F.array_distinct(F.flatten(F.transform(dup_indices, get_word_positions)))
        )

    ngrams = F.transform(F.sequence(F.lit(0), n_ngrams - 1), build_ngram)
    return F.when(
        n_ngrams > 1, evaluate_once(F.sort_array(ngrams), count_covered_words)
    ).otherwise(0)
