"""Learn payment types, merchant categories and purposes from unlabelled transaction descriptions.

A description is usually boilerplate around a counterparty name, as in "DIRECT DEBIT NORTHWIND
ENERGY". The name tends to be the description's rarest word. Masking such words leaves a
*template*, "direct debit * energy": the prefix is the payment type and the suffix is the merchant
category. Templates with similar words, amounts and booking times are clustered into a *purpose*.

All descriptions and words are used, and all counts stay in distributed DataFrames.
"""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.functions.money import from_cents, to_cents
from tallyrisk.functions.numbers import fill_default, safe_divide, sum_where
from tallyrisk.functions.text import wording, words
from tallyrisk.models.families import repartition_deterministically, without_summary
from tallyrisk.operators.frames import alias_columns, with_computed
from tallyrisk.operators.joins import lookup_join
from tallyrisk.schemas import CUSTOMER_ID_COLUMN
from tallyrisk.sources.workspace import materialise

_NAME_PLACEHOLDER = "*"
_WORDS_PER_LABEL = 3
# Minimum frequency for a word in a purpose label, relative to that purpose's most frequent word.
_LABEL_WORD_SHARE = 0.1
# Standing orders and direct debits tend to be booked before this hour.
_MORNING_START_HOUR = 6
_WORD_HASH_BUCKETS = 2**12
_SEEDING_ROWS = 5000
# Credits and debits with the same template, such as a purchase and its refund, are modelled separately.
_TEMPLATE_KEYS = ("template", "credit")
_FACETS = ("payment_type", "merchant_category", "purpose_id", "purpose")


@dataclass(frozen=True)
class CategoryModel:
    """The template vocabulary and a lookup table of the categories learnt for each template."""

    stock_words: DataFrame
    templates: DataFrame

    def categorise(self, ledger: DataFrame) -> DataFrame:
        """Add `payment_type`, `merchant_category`, `purpose_id` and `purpose`; null if unknown."""
        txns = with_computed(ledger, "text", wording("description")).withColumn(
            "credit", _is_credit()
        )
        texts = materialise(txns.select("text").distinct())
        matched = lookup_join(
            _extract_templates(texts, self.stock_words), self.templates, "template"
        )
        facets = matched.select("text", "credit", *_FACETS)
        categorised = lookup_join(txns, facets, ["text", "credit"], "left")
        return categorised.select(*ledger.columns, *_FACETS)


def learn_categories(
    ledger: DataFrame, purposes: int = 24, seed: int = 0
) -> CategoryModel:
    """Aggregate the ledger by description in a single pass and fit the model on the aggregates."""
    amount = F.col("amount").cast("double")
    # Non-text features as (expression, weight), weighted relative to the unit-norm text vector.
    features = {
        "direction": (F.signum(amount), 2),
        "size": (F.log10(1 + F.abs(amount)), 1.5),
        "whole": ((amount % 1 == 0).cast("double"), 1),
        "overnight": (
            (F.hour("txn_timestamp") < _MORNING_START_HOUR).cast("double"),
            1.5,
        ),
    }
    texts = materialise(
        ledger.groupBy(
            *alias_columns(text=wording("description"), credit=_is_credit())
        ).agg(
            F.count("*").alias("txn_rows"),
            *(F.sum(features[name][0]).alias(name) for name in features),
        )
    )
    template_words = materialise(_find_template_words(texts))
    means = {name: fill_default(F.sum(name) / F.sum("txn_rows")) for name in features}
    weighted = F.array(
        *(F.round(features[name][1] * mean, 3) for name, mean in means.items())
    )
    templates = materialise(
        texts.join(
            _extract_templates(texts.select("text").distinct(), template_words), "text"
        )
        .groupBy(*_TEMPLATE_KEYS)
        .agg(
            *alias_columns(
                txn_rows=F.sum("txn_rows"),
                habits=weighted,
                overnight=means["overnight"] > 0.5,
            )
        )
    )
    clustered = _cluster_templates(materialise(_with_facets(templates)), purposes, seed)
    return CategoryModel(template_words, _label_clusters(clustered))


def purpose_signals(categorised: DataFrame) -> DataFrame:
    """Aggregate transaction count, inflow, outflow and share of spend per customer and purpose."""
    cents = to_cents()
    total_spend = F.sum("money_out").over(Window.partitionBy(CUSTOMER_ID_COLUMN))
    return (
        categorised.filter(F.col(CUSTOMER_ID_COLUMN).isNotNull())
        .groupBy(CUSTOMER_ID_COLUMN, "purpose_id", "purpose")
        .agg(
            *alias_columns(
                txn_rows=F.count("*"),
                money_in=from_cents(sum_where(cents > 0, cents)),
                money_out=from_cents(sum_where(cents < 0, -cents)),
            )
        )
        .withColumn("spend_share", safe_divide(F.col("money_out"), total_spend))
    )


def _is_credit() -> Column:
    return fill_default(F.col("amount") > 0, False)


def _tokens() -> Column:
    """Tokenise the normalised `text`, dropping single letters, which are mostly fragments of codes."""
    return F.regexp_extract_all("text", F.lit("[a-z]{2,}"), 0)


def _find_template_words(texts: DataFrame) -> DataFrame:
    """Return the words that are not treated as a counterparty name in most of their transactions.

    A word is treated as a name if it is the rarest in its text and another word there is more frequent.
    """
    tokens = texts.select(
        "text", "credit", "txn_rows", F.explode(F.array_distinct(_tokens()))
    )
    tokens = tokens.withColumnRenamed("col", "word")
    word_counts = tokens.groupBy("word").agg(F.sum("txn_rows").alias("count"))
    count = F.col("count")
    text_window = Window.partitionBy("text", "credit")
    is_name = (count == F.min(count).over(text_window)) & (
        count < F.max(count).over(text_window)
    )
    return (
        lookup_join(tokens, word_counts, "word")
        .withColumn("vote", F.when(is_name, -1).otherwise(1) * F.col("txn_rows"))
        .groupBy("word")
        .agg(F.sum("vote").alias("votes"))
        .filter("votes > 0")
        .select("word")
    )


def _extract_templates(texts: DataFrame, template_words: DataFrame) -> DataFrame:
    """Return the `template` for each distinct `text` that has at least one token."""
    tokens = texts.select("text", F.posexplode(_tokens()).alias("place", "word"))
    joined = lookup_join(
        tokens, template_words.withColumn("kept", F.col("word")), "word", "left"
    )
    masked_word = fill_default("kept", _NAME_PLACEHOLDER).alias("word")
    sorted_tokens = F.sort_array(F.collect_list(F.struct("place", masked_word)))
    template = F.array_join(F.array_distinct(sorted_tokens["word"]), " ")
    return joined.groupBy("text").agg(template.alias("template"))


def _with_facets(templates: DataFrame) -> DataFrame:
    """Add each template's `payment_type` and `merchant_category`.

    The prefix before the name is the payment type if there is also a suffix, unless it starts with
    a word found in any template's suffix, as in "rent unit * court". With no explicit type, one is
    inferred from booking time and direction, such as "scheduled debit" for overnight payments.
    """
    prefix, suffix = F.col("before"), F.col("after")
    parts = (
        templates.withColumn(
            "before", F.trim(F.substring_index("template", _NAME_PLACEHOLDER, 1))
        )
        .withColumn(
            "after",
            F.expr(
                f"btrim(substr(template, length(before) + 1), ' {_NAME_PLACEHOLDER}')"
            ),
        )
        .withColumn("word", F.substring_index(prefix, " ", 1))
    )
    suffix_words = parts.select(
        F.explode(words(suffix)).alias("word"), F.lit(True).alias("subject")
    )
    has_explicit_type = (prefix != "") & (suffix != "") & F.isnull("subject")
    inferred_type = F.expr(
        "if(overnight, 'scheduled ', 'other ') || if(credit, 'credit', 'debit')"
    )
    category = F.when(has_explicit_type, suffix).otherwise(
        F.trim(F.concat_ws(" ", prefix, suffix))
    )
    facets = alias_columns(
        payment_type=F.when(has_explicit_type, prefix).otherwise(inferred_type),
        merchant_category=F.nullif(category, F.lit("")),
    )
    joined = lookup_join(parts, suffix_words.distinct(), "word", "left")
    return joined.select(*_TEMPLATE_KEYS, "txn_rows", "habits", *facets)


def _cluster_templates(templates: DataFrame, purposes: int, seed: int) -> DataFrame:
    """Add `purpose_id` by running k-means on all templates' category words and non-text features."""
    if len(templates.take(2)) < 2:
        return templates.withColumn("purpose_id", F.lit(0)).drop("habits")
    features_df = templates.withColumns(
        {
            "kind": F.concat_ws(" ", *_TEMPLATE_KEYS),
            "words": words("merchant_category"),
            "habits": array_to_vector(F.col("habits")),
        }
    )
    for stage in (
        HashingTF(numFeatures=_WORD_HASH_BUCKETS, inputCol="words", outputCol="counts"),
        Normalizer(inputCol="counts", outputCol="wording"),
        VectorAssembler(inputCols=["wording", "habits"], outputCol="features"),
    ):
        features_df = stage.transform(features_df)
    # MLlib ignores weights when initialising centroids, so replicate templates by frequency.
    total_txns = templates.agg(F.sum("txn_rows")).first()[0]
    n_copies = F.ceil(F.col("txn_rows") / total_txns * _SEEDING_ROWS).cast("int")
    weights = F.array_repeat(F.col("txn_rows") / n_copies, n_copies)
    train_df = features_df.withColumn("weight", F.explode(weights))
    kmeans = KMeans(
        k=purposes, seed=seed, weightCol="weight", predictionCol="purpose_id"
    )
    # Unlike the block solver, the row solver handles fewer distinct templates than clusters.
    fitted = kmeans.setSolver("row").fit(
        repartition_deterministically(train_df, "kind")
    )
    model = without_summary(fitted, features_df.sparkSession)
    clustered = model.transform(features_df).select(*templates.columns, "purpose_id")
    return materialise(clustered.drop("habits"))


def _label_clusters(clustered: DataFrame) -> DataFrame:
    """Label each purpose with its most frequent words. Each task emits only its local top k for ranking."""
    rank_window = Window.partitionBy("purpose_id").orderBy(F.desc("txn_rows"), "word")
    top_words = F.sort_array(F.collect_list(F.struct("place", "txn_rows", "word")))
    min_count = _LABEL_WORD_SHARE * F.col("leaders")[0]["txn_rows"]
    label = F.array_join(
        F.filter("leaders", lambda word: word["txn_rows"] >= min_count)["word"], ", "
    )
    labels = (
        clustered.withColumn("word", F.explode(words("merchant_category")))
        .groupBy("purpose_id", "word")
        .agg(F.sum("txn_rows").alias("txn_rows"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= _WORDS_PER_LABEL)
        .groupBy("purpose_id")
        .agg(top_words.alias("leaders"))
        .select("purpose_id", label.alias("purpose"))
    )
    return clustered.join(F.broadcast(labels), "purpose_id", "left")
