"""Queries for keyword analysis of transaction descriptions."""

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.operators import keywords, sketches, wording_drift
from tallyrisk.sources.tables import read_table, read_tables


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each description to lower-case words."""
    return keywords.clean_descriptions(read_table(spark, data_dir, "ledger"))


def keyword_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag transactions with the categories of the keyword rules they match."""
    return keywords.tag_transactions(
        *read_tables(spark, data_dir, "ledger", "keyword_rules")
    )


def keyword_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and amounts by customer and keyword category as candidate features."""
    return keywords.aggregate_by_category(keyword_transactions(spark, data_dir))


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per keyword rule, including rules with no matches."""
    return keywords.count_keyword_hits(
        *read_tables(spark, data_dir, "ledger", "keyword_rules")
    )


def keyword_discovery(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Return the most frequent words not covered by any keyword rule."""
    return keywords.discover_keywords(
        *read_tables(spark, data_dir, "ledger", "keyword_rules"), top
    )


def description_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly keyword match rate, new word count and word distribution drift."""
    ledger, rules = read_tables(spark, data_dir, "ledger", "keyword_rules")
    return wording_drift.description_drift(ledger, rules)


def word_default_rates(
    spark: SparkSession, data_dir: str, min_customers: int = 20
) -> DataFrame:
    """Compute default rates for customers with and without each word in their descriptions."""
    ledger, labels = read_tables(spark, data_dir, "ledger", "customer_labels")
    return keywords.compute_word_default_rates(ledger, labels, min_customers)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words and their counts using a fixed-size sketch."""
    return sketches.estimate_frequent_words(read_table(spark, data_dir, "ledger"))
