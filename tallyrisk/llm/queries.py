"""Predefined corpus queries, each callable with `(spark, data_dir)`.

`data_dir` contains `documents.parquet`, `labels.parquet` and `pages.parquet`. Vocabulary files are
read from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.llm import warc
from tallyrisk.llm.corpus import text_or_empty
from tallyrisk.llm.exact_dedup import duplicate_groups
from tallyrisk.llm.line_quality import fit_line_quality
from tallyrisk.llm.near_dedup import near_duplicate_classes
from tallyrisk.llm.packing import tokenize_into_pieces, pack_pieces
from tallyrisk.llm.piece_model import load_piece_model
from tallyrisk.llm.quality_rules import COUNTS, apply_quality_rules, fit_quality_rules
from tallyrisk.llm.secret_scan import (
    BASE_KINDS,
    LIVE,
    find_secrets,
    secrets_by_document,
)
from tallyrisk.llm.sentence_pieces import decode_ids, encode_documents
from tallyrisk.llm.tokenizing import read_tokenizer_file
from tallyrisk.llm.toxicity import ToxicityModel, fit_toxicity
from tallyrisk.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rule_table
from tallyrisk.operators.frames import alias_columns
from tallyrisk.operators.joins import lookup_join
from tallyrisk.sources.tables import table_path
from tallyrisk.sources.workspace import materialise, new_run_dir

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# (number of folds, fold held out from training). Folds are assigned by hashing the document id.
TOXICITY_FOLD, QUALITY_FOLD = (5, 0), (3, 1)
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def train_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model using the labels in `data_dir`, excluding the held-out fold."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return fit_toxicity(documents, labels.filter(~_is_held_out(*TOXICITY_FOLD)))


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's packed position, replacing its token ids with a checksum."""
    tokenizer = read_tokenizer_file(
        documents.sparkSession, PACKING_TOKENIZER, tokenizer_dir
    )
    pieces = (
        tokenize_into_pieces(documents, tokenizer)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces, expected_pieces=documents.count())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and list its toxic passages."""
    documents = read_corpus_table(spark, data_dir)
    scored_df = documents.select(
        "doc_id", train_toxicity_model(documents, data_dir).assess().alias("found")
    )
    return scored_df.select(*_prediction_columns(TOXICITY_FOLD), "found.passages")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position."""
    return packing_plan(read_corpus_table(spark, data_dir), tokenizer_dir)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its lines and include the per-line scores."""
    documents, labels = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "labels")
    )
    model = fit_line_quality(documents, labels.filter(~_is_held_out(*QUALITY_FOLD)))
    scored_df = documents.select("doc_id", model.assess().alias("found"))
    return scored_df.select(*_prediction_columns(QUALITY_FOLD), "found.line_scores")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected using fixed and learned rules on text statistics."""
    documents, labels = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "labels")
    )
    verdicts = apply_quality_rules(documents, fit_quality_rules(documents, labels))
    return verdicts.select("doc_id", *COUNTS, "base_failed", "kept", "rule")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    clusters = near_duplicate_classes(read_corpus_table(spark, data_dir))
    return clusters.select("doc_id", "class_id", "kept")


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the same text."""
    model = load_piece_model(read_tokenizer_file(spark, PIECE_MODEL, tokenizer_dir))
    documents = read_corpus_table(spark, data_dir).withColumn(
        "text_hash", F.xxhash64(text_or_empty())
    )
    encoded_df = encode_documents(documents, model, keep=("doc_id", "text_hash"))
    is_lossless = F.xxhash64(decode_ids("ids", model)) == F.col("text_hash")
    return encoded_df.select(
        "doc_id", "ids", *alias_columns(n_pieces=F.size("ids"), round_trip=is_lossless)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule matching its URL."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and flag the one to keep in each group."""
    return duplicate_groups(read_corpus_table(spark, data_dir)).drop("n_rows")


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return payload sizes and digests."""
    archive_dir = output or new_run_dir(spark, "warc")
    index = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir
    )
    payload_cols = alias_columns(
        payload_bytes=F.length("payload").cast("long"),
        payload_digest=F.sha2("payload", 256),
    )
    declared_digest = F.col("payload_digest").alias("stated")
    records = warc.read_records(index, archive_dir)
    record_stats = materialise(
        records.select(
            "page_id", *payload_cols, "record_type", "refers_to", declared_digest
        )
    )
    responses = record_stats.filter(F.isnull("refers_to"))
    revisits = record_stats.filter(F.isnotnull("refers_to")).drop(
        "payload_bytes", "payload_digest"
    )
    referenced_responses = responses.join(
        revisits.select("stated").distinct(), "stated"
    )
    payloads = referenced_responses.select(
        "stated", "payload_bytes", "payload_digest"
    ).distinct()
    return responses.unionByName(
        lookup_join(revisits, payloads, "stated", "left")
    ).drop("stated")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document and count those classified as live."""
    documents = read_corpus_table(spark, data_dir)

    def count_secrets(field: str, value: str) -> Column:
        return F.size(F.filter("secrets", lambda secret: secret[field] == value)).cast(
            "long"
        )

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    base_secrets = F.filter("secrets", lambda secret: secret.kind.isin(*BASE_KINDS))
    return secrets_by_document(documents, find_secrets(documents)).select(
        "doc_id",
        *(count_secrets("kind", kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(base_secrets), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        count_secrets("status", LIVE).alias("n_live"),
    )


def _is_held_out(folds: int, held_out_fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == held_out_fold


def _prediction_columns(fold_spec: tuple[int, int]) -> list[Column]:
    score = F.col("found.score")
    columns = alias_columns(
        held_out=_is_held_out(*fold_spec),
        score=score,
        predicted=(score >= 0.5).cast("int"),
    )
    return [F.col("doc_id"), *columns]
