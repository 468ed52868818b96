"""Credential scanning in Spark SQL, using ownership to distinguish live secrets from examples.

An example key from documentation appears under many owners, while a leaked key has a single owner.
Each candidate is therefore hashed, and its distinct repositories and owners are counted across the
corpus. Plaintext secrets are never shuffled, stored or returned.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.llm.corpus import evaluate_once, text_or_empty
from tallyrisk.operators.frames import alias_columns
from tallyrisk.operators.joins import lookup_join
from tallyrisk.sources.workspace import materialise

LIVE = "live"
COPIED = "copied"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose `group` captures a secret of at least `min_length` and must end the match.

    Matches of `base` patterns are always reported. Other matches are reported only when live.
    """

    name: str
    pattern: str
    group: int = 0
    min_length: int = 0
    base: bool = False


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        base=True,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", base=True),
    SecretPattern("hex", "[0-9a-f]{24,}", base=True),
    # Documented access token prefixes for common developer services.
    SecretPattern(
        "vendor", r"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{16,}"
    ),
    SecretPattern("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    SecretPattern(
        "private_key",
        r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]{40,}+)(?=-----END)",
        group=1,
    ),
    SecretPattern(
        "url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=6
    ),
    SecretPattern("bearer", r"Bearer\x20+([\w.~+/=-]{20,})", group=1),
)
BASE_KINDS = tuple(kind.name for kind in SECRET_PATTERNS if kind.base)

# Matches placeholder values: common dummy words or a single repeated character.
_PLACEHOLDER = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your|xxxx|^(.)\1*+$"
)
_DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")


def find_secrets(
    documents: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    max_owners: int = 2,
    max_repositories: int = 20,
) -> DataFrame:
    """Return each secret's document key, `kind`, offsets, `secret_sha256` and ownership counts.

    Matches of each kind are leftmost and non-overlapping. `start` (inclusive) and `end` (exclusive)
    are zero-based code point offsets of the full match. The secret begins at `secret_start`.

    `status` is "copied" if `n_owners` exceeds `max_owners`, or if the secret has multiple owners
    and appears in more than `max_repositories` repositories. Otherwise it is "placeholder" for
    dummy values and "live" for the rest. Null owners and repositories are not counted. Documents
    are keyed by (`doc_id`, `text_hash`), so rows with the same key are reported once.
    """
    candidates = materialise(_find_candidates(documents, repository_col, owner_col))
    owner_counts, repository_counts = (
        candidates.filter("valid")
        .groupBy("secret_sha256")
        .agg(F.count_distinct(col).alias(name))
        for col, name in (("owner", "n_owners"), ("repository", "n_repositories"))
    )
    ownership = owner_counts.join(repository_counts, "secret_sha256")
    is_copied = (F.col("n_owners") > max_owners) | (
        (F.col("n_owners") > 1) & (F.col("n_repositories") > max_repositories)
    )
    status = (
        F.when(is_copied, COPIED)
        .when(F.col("placeholder"), PLACEHOLDER)
        .otherwise(LIVE)
    )
    return (
        lookup_join(_resolve_match_offsets(candidates), ownership, "secret_sha256")
        .withColumn("status", status)
        .filter(F.col("kind").isin(*BASE_KINDS) | (F.col("status") == LIVE))
        .drop("placeholder")
    )


def secrets_by_document(documents: DataFrame, secrets: DataFrame) -> DataFrame:
    """Return `doc_id` and a possibly empty `secrets` array for each input row.

    Secrets are sorted by start offset, then by their order in `SECRET_PATTERNS`.
    """
    rank = F.array_position(
        F.lit([kind.name for kind in SECRET_PATTERNS]), F.col("kind")
    ).alias("rank")
    sorted_secrets = F.sort_array(
        F.collect_list(F.struct("start", rank, "kind", "end", "status"))
    )
    grouped_df = secrets.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        sorted_secrets.alias("secrets")
    )
    joined_df = lookup_join(
        documents.select(*_document_key()), grouped_df, _DOCUMENT_KEY_COLUMNS, "left"
    )
    return joined_df.select("doc_id", F.coalesce("secrets", F.array()).alias("secrets"))


def redact_secrets(
    documents: DataFrame, secrets: DataFrame, mask: str = "[SECRET]"
) -> DataFrame:
    """Mask the given secrets in `text`, preserving all rows and columns.

    Overlapping secrets are merged into one mask, and null text stays null. Filter `secrets` by
    `status` first to leave examples unredacted.
    """
    doc_window = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy(
        "secret_start", "end"
    )
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = F.isnull("reached") | (F.col("secret_start") > F.col("reached"))
    gap = F.struct(
        F.coalesce("reached", F.lit(0)).alias("start"), F.col("secret_start")
    )
    gaps_df = (
        secrets.withColumn("reached", prev_max_end)
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.when(starts_new_span, gap))).alias("gaps"),
            F.max("end").alias("tail"),
        )
    )
    text = F.col("row.text")
    unmasked_segments = F.transform(
        "gaps", lambda gap: F.substr(text, gap.start + 1, gap.secret_start - gap.start)
    )
    masked_text = F.concat_ws(
        mask, unmasked_segments, F.substr(text, F.col("tail") + 1)
    )
    row = F.col("row").withField(
        "text", F.when(F.isnull("gaps"), text).otherwise(masked_text)
    )
    keyed_df = documents.select(F.struct("*").alias("row"), *_document_key())
    return (
        lookup_join(keyed_df, gaps_df, _DOCUMENT_KEY_COLUMNS, "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _document_key() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")]


def _find_candidates(
    documents: DataFrame, repository_col: str, owner_col: str
) -> DataFrame:
    """Extract the matches of all secret patterns in a single pass over the documents."""
    ownership_cols = alias_columns(
        repository=F.col(repository_col), owner=F.col(owner_col)
    )
    matches = F.concat(
        *(_extract_matches(kind, text_or_empty()) for kind in SECRET_PATTERNS)
    )
    return documents.select(
        *_document_key(), *ownership_cols, F.inline_outer(matches)
    ).filter(F.isnotnull("kind"))


def _extract_matches(kind: SecretPattern, text: Column) -> Column:
    """Extract a pattern's matches. `advance` is a match's end relative to the previous end."""

    def build_candidate(context: Column, index: Column) -> Column:
        match = context["match"]
        # Include the following text when re-matching, since the pattern may use a lookahead.
        secret = F.regexp_extract(
            F.concat(match, context["after"]), kind.pattern, kind.group
        )
        return F.struct(
            *alias_columns(
                kind=F.lit(kind.name),
                number=index,
                advance=F.length(context["before"]) + F.length(match),
                length=F.length(match),
                secret_length=F.length(secret),
                valid=F.length(secret) >= kind.min_length,
                placeholder=secret.rlike(_PLACEHOLDER),
                secret_sha256=F.sha2(secret, 256),
            )
        )

    def build_candidates(matches: Column, gaps: Column) -> Column:
        before, after = (F.slice(gaps, start, F.size(matches)) for start in (1, 2))
        contexts = F.arrays_zip(before, matches, after)
        schema = "array<struct<before: string, match: string, after: string>>"
        return F.transform(contexts.cast(schema), build_candidate)

    def build_if_matched(matches: Column) -> Column:
        candidates = evaluate_once(
            F.split(text, kind.pattern), lambda gaps: build_candidates(matches, gaps)
        )
        return F.when(F.size(matches) > 0, candidates).otherwise(F.array())

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(kind.pattern), 0), build_if_matched
    )


def _resolve_match_offsets(candidates: DataFrame) -> DataFrame:
    """Compute absolute match offsets from a running sum of `advance`.

    Matches below the minimum length contribute to the sum, so they are filtered out afterwards.
    """
    end = F.sum("advance").over(
        Window.partitionBy(*_DOCUMENT_KEY_COLUMNS, "kind").orderBy("number")
    )
    offsets_df = (
        candidates.drop("repository", "owner").distinct().withColumn("end", end)
    )
    return offsets_df.filter("valid").select(
        *_DOCUMENT_KEY_COLUMNS,
        "kind",
        F.expr("end - length AS start"),
        F.expr("end - secret_length AS secret_start"),
        "end",
        "secret_sha256",
        "placeholder",
    )
