"""Keyword tagging, rule monitoring and keyword discovery for transaction descriptions.

Rules are kept in a table and joined on their first word, so the cost per transaction does not
grow with the number of rules.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.functions.money import from_cents, to_cents
from tallyrisk.functions.numbers import fill_default, safe_divide, sum_where
from tallyrisk.functions.text import clean_text, has_keyword, lower_text, words
from tallyrisk.operators.frames import (
    alias_columns,
    as_scalar_subquery,
    union_all,
    with_computed,
)
from tallyrisk.operators.joins import lookup_join
from tallyrisk.operators.labels import get_consistent_labels
from tallyrisk.schemas import CUSTOMER_ID_COLUMN, LABEL_COLUMN
from tallyrisk.sources.workspace import materialise


def clean_descriptions(ledger: DataFrame) -> DataFrame:
    """Return each description with `clean_desc`, its lower-case words joined by single spaces."""
    cleaned = clean_text("description").alias("clean_desc")
    return ledger.select("transaction_id", "description", cleaned)


def filter_by_keywords(ledger: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Return transactions whose description contains any keyword as a whole word or phrase."""
    return ledger.filter(has_keyword(lower_text("description"), keywords))


def normalise_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by category and cleaned keyword, keeping the most permissive."""
    return (
        rules.withColumn("keyword", clean_text("keyword"))
        .filter(F.col("keyword") != "")
        .groupBy("category", "keyword")
        .agg(F.bool_and("credits_only").alias("credits_only"))
        .withColumn("phrase", _pad_with_spaces(F.col("keyword")))
    )


def tag_transactions(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per transaction and matching category, with the sorted matching `keywords`.

    Each rule row holds all rules in its category, so every match can compute the full keyword list.
    Keeping only the match on the first keyword avoids regrouping and shuffling the transactions.
    """
    category_rules = F.collect_list(F.struct("keyword", "phrase", "credits_only"))
    rules = normalise_rules(rules).withColumn(
        "siblings", F.sort_array(category_rules.over(Window.partitionBy("category")))
    )
    matched_rules = F.filter(
        "siblings", lambda rule: _matches_rule(rule["phrase"], rule["credits_only"])
    )
    return (
        with_computed(
            match_keyword_rules(ledger, rules), "keywords", matched_rules["keyword"]
        )
        .filter(F.col("keyword") == F.get("keywords", 0))
        .select("transaction_id", CUSTOMER_ID_COLUMN, "amount", "category", "keywords")
    )


def aggregate_by_category(tagged_transactions: DataFrame) -> DataFrame:
    """Aggregate `tag_transactions` output into counts and amounts per customer and category.

    This turns a new keyword rule into a candidate feature without a code change.
    """
    cents = to_cents()
    return (
        tagged_transactions.filter(F.isnotnull(CUSTOMER_ID_COLUMN))
        .groupBy(CUSTOMER_ID_COLUMN, "category")
        .agg(
            *alias_columns(
                txn_rows=F.count("*"),
                money_in=from_cents(sum_where(cents > 0, cents)),
                money_out=from_cents(sum_where(cents < 0, -cents)),
            )
        )
    )


def count_keyword_hits(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Report hits, customers and first and last match times per keyword, even with zero hits."""
    rules = normalise_rules(rules)
    customer_hits = (
        match_keyword_rules(ledger, rules)
        .groupBy("category", "keyword", CUSTOMER_ID_COLUMN)
        .agg(
            *alias_columns(
                n=F.count("*"),
                first=F.min("txn_timestamp"),
                last=F.max("txn_timestamp"),
            )
        )
    )
    return (
        union_all([customer_hits, rules.select("category", "keyword")])
        .groupBy("category", "keyword")
        .agg(
            *alias_columns(
                hits=fill_default(F.sum("n")),
                customers=F.count(CUSTOMER_ID_COLUMN),
                first_seen=F.min("first"),
                last_seen=F.max("last"),
            )
        )
    )


def discover_keywords(ledger: DataFrame, rules: DataFrame, top: int = 100) -> DataFrame:
    """Return the top words by transaction count that do not appear in any rule.

    Customers are counted in a second pass, for the top words only. Each word maps to a bit, so a
    task holds one bitmask per customer and 64 words instead of an entry per customer and word.
    """
    rule_words = rules.select(F.explode(words("keyword")).alias("word"))
    sort_order = [F.desc("txn_rows"), F.asc("word")]
    occurrences = ledger.withColumn(
        "word", F.explode(F.array_distinct(words("description")))
    )
    top_words = materialise(
        occurrences.groupBy("word")
        .agg(*alias_columns(txn_rows=F.count("*"), first_seen=F.min("txn_timestamp")))
        .join(rule_words, "word", "left_anti")
        .orderBy(*sort_order)
        .limit(top)
        .withColumn("word_rank", F.row_number().over(Window.orderBy(*sort_order)))
    )
    word_bits = top_words.selectExpr(
        "word", "word_rank DIV 64 AS block", "shiftleft(1L, word_rank % 64) AS bit"
    )
    customer_masks = (
        lookup_join(
            occurrences.select(CUSTOMER_ID_COLUMN, "word").dropna(), word_bits, "word"
        )
        .groupBy(CUSTOMER_ID_COLUMN, "block")
        .agg(F.bit_or("bit").alias("used"))
    )
    customer_counts = (
        lookup_join(customer_masks, word_bits, "block")
        .filter("(used & bit) != 0")
        .groupBy("word")
        .agg(F.count("*").alias("customers"))
    )
    return (
        top_words.join(customer_counts, "word", "left")
        .withColumn("customers", fill_default("customers"))
        .select("word", "word_rank", "txn_rows", "customers", "first_seen")
        .orderBy("word_rank")
    )


def compute_word_default_rates(
    ledger: DataFrame, labels: DataFrame, min_customers: int = 20
) -> DataFrame:
    """Compute default rates of labelled customers with and without each word, to screen flags."""
    customers = ledger.select(CUSTOMER_ID_COLUMN).distinct()
    customer_labels = materialise(
        get_consistent_labels(labels).join(customers, CUSTOMER_ID_COLUMN)
    )
    agg_exprs = alias_columns(customers=F.count("*"), defaults=F.sum(LABEL_COLUMN))
    other_counts = {
        name: F.col(f"everyone.{name}") - F.col(name)
        for name in ("customers", "defaults")
    }
    return (
        lookup_join(ledger, customer_labels, CUSTOMER_ID_COLUMN)
        .select(
            CUSTOMER_ID_COLUMN,
            LABEL_COLUMN,
            F.explode(words("description")).alias("word"),
        )
        .distinct()
        .groupBy("word")
        .agg(*agg_exprs, F.avg(LABEL_COLUMN).alias("default_rate"))
        .filter(F.col("customers") >= min_customers)
        .withColumn("everyone", as_scalar_subquery(customer_labels.agg(*agg_exprs)))
        .withColumn(
            "other_default_rate",
            safe_divide(other_counts["defaults"], other_counts["customers"]),
        )
        .drop("everyone")
    )


def match_keyword_rules(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per transaction and matching rule. `rules` must already be normalised."""
    occurrences = (
        ledger.withColumn("words", words("description"))
        .withColumn("text", _pad_with_spaces(F.array_join("words", " ")))
        .withColumn("word", F.explode(F.array_distinct("words")))
    )
    rules_by_first_word = rules.withColumn("word", F.substring_index("keyword", " ", 1))
    candidates = lookup_join(occurrences, rules_by_first_word, "word")
    return candidates.filter(_matches_rule(F.col("phrase"), F.col("credits_only")))


def _matches_rule(phrase: Column, credits_only: Column) -> Column:
    return (~credits_only | (F.col("amount") > 0)) & F.col("text").contains(phrase)


def _pad_with_spaces(cleaned_text: Column) -> Column:
    """Add a space at each end so that substring searches match only whole words."""
    return F.concat(F.lit(" "), cleaned_text, F.lit(" "))
