"""Monthly drift in transaction descriptions, which can stop keyword features from matching."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.functions.dates import month_start
from tallyrisk.functions.numbers import fill_default
from tallyrisk.functions.text import clean_text, words
from tallyrisk.operators.frames import alias_columns, union_all
from tallyrisk.operators.joins import lookup_join
from tallyrisk.operators.keywords import normalise_rules, match_keyword_rules
from tallyrisk.sources.workspace import materialise

_MONTH = "month_start"


def description_drift(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the keyword match rate, new words and drift for each month with timestamped rows.

    `js_divergence` is the Jensen-Shannon divergence, in bits, between a month's word distribution
    and that of the previous month with data. Comparison metrics are null for the first month.
    The ledger is scanned once and aggregated to distinct descriptions.
    """
    group_keys = alias_columns(
        month_start=month_start(F.col("txn_timestamp")),
        description=clean_text("description"),
        amount=F.signum("amount"),
    )
    descriptions = materialise(
        ledger.filter("txn_timestamp IS NOT NULL")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("rows"))
        .withColumn("text_no", F.monotonically_increasing_id())
    )
    occurrences = descriptions.withColumn(
        "word", F.explode(F.array_distinct(words("description")))
    )
    word_counts = materialise(
        occurrences.groupBy(_MONTH, "word").agg(F.sum("rows").alias("rows"))
    )
    first_seen = word_counts.groupBy("word").agg(F.min(_MONTH).alias(_MONTH))
    partial_metrics = union_all(
        [
            descriptions.select(_MONTH, F.col("rows").alias("txn_rows")),
            _distinct_monthly_row_counts(
                match_keyword_rules(descriptions, normalise_rules(rules)),
                "keyword_rows",
            ),
            _distinct_monthly_row_counts(
                lookup_join(occurrences, first_seen, [_MONTH, "word"]), "new_word_rows"
            ),
            first_seen.select(_MONTH, F.lit(1).alias("new_words")),
            _divergence_by_word(descriptions, word_counts),
        ]
    )
    total_rows = F.sum("txn_rows")
    drift_exprs = {
        "new_words": fill_default(F.sum("new_words")),
        "new_word_rate": fill_default(F.sum("new_word_rows")) / total_rows,
        "js_divergence": F.sum("divergence"),
    }
    monthly_metrics = partial_metrics.groupBy(_MONTH).agg(
        *alias_columns(
            txn_rows=total_rows,
            keyword_rate=fill_default(F.sum("keyword_rows")) / total_rows,
            **drift_exprs,
        )
    )
    has_previous = F.lag(_MONTH).over(Window.orderBy(_MONTH)).isNotNull()
    return monthly_metrics.withColumns(
        {name: F.when(has_previous, F.col(name)) for name in drift_exprs}
    )


def _distinct_monthly_row_counts(matches: DataFrame, output_col: str) -> DataFrame:
    distinct_matches = matches.select(_MONTH, "text_no", "rows").distinct()
    return distinct_matches.select(_MONTH, F.col("rows").alias(output_col))


def _divergence_by_word(descriptions: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Compute per-word JS divergence terms where a month and the previous one both have words."""
    month_window = Window.orderBy(_MONTH)
    total = F.col("total")
    monthly_totals = (
        union_all([descriptions.select(_MONTH), word_counts])
        .groupBy(_MONTH)
        .agg(F.sum("rows").alias("total"))
        .withColumn("own", F.when(F.lag(total).over(month_window) > 0, F.col(_MONTH)))
        .withColumn(
            "next",
            F.when(
                F.lead(total).over(month_window) > 0, F.lead(_MONTH).over(month_window)
            ),
        )
    )
    word_shares = lookup_join(word_counts, monthly_totals, _MONTH).selectExpr(
        "word",
        f"stack(2, own, rows / total, 0D, next, 0D, rows / total) AS ({_MONTH}, now, before)",
    )
    current_share = F.sum("now")
    previous_share = F.sum("before")

    def compute_js_term(share: Column) -> Column:
        return F.when(
            share > 0, share * F.log2(2 * share / (current_share + previous_share)) / 2
        ).otherwise(0.0)

    by_word = word_shares.filter(F.isnotnull(_MONTH)).groupBy(_MONTH, "word")
    return by_word.agg(
        (compute_js_term(current_share) + compute_js_term(previous_share)).alias(
            "divergence"
        )
    ).drop("word")
