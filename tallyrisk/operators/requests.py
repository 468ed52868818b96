"""Decoding and validating the JSON bodies of scoring requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.json_text import extract_json_members
from tallyrisk.operators.frames import with_computed
from tallyrisk.schemas import REQUEST_FIELDS, REQUEST_FLAG_FIELDS


def validate_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate redelivered requests and apply `decode_requests`, giving one row per request.

    The deduplication shuffle also distributes the decoding across all cores.
    """
    required_columns = dict.fromkeys(["request_id", *keep, "body"])
    return decode_requests(requests.select(*required_columns).distinct(), keep)


def decode_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse and validate the request bodies in a batch or streaming DataFrame.

    Returns `request_id`, the `keep` columns, `valid`, `reason` and the nine request fields.

    The four numeric fields are required; the five flags are integers and default to 0. Numeric
    strings and booleans are accepted, explicit nulls are rejected, and unknown fields are ignored.
    `reason` is "bad_json" or names the first failing field, such as "missing:txn_count" or
    "invalid:kw_rent".
    """
    fields_sql = ", ".join(
        f"{_validated_field_sql(name)} AS {name}" for name in REQUEST_FIELDS
    )
    error_cases_sql = " ".join(
        f"WHEN fields.{name} IS NULL THEN nvl2(json.{name}, 'invalid:{name}', 'missing:{name}')"
        for name in REQUEST_FIELDS
    )
    reason = F.expr(f"CASE WHEN json IS NULL THEN 'bad_json' {error_cases_sql} END")
    return (
        requests.transform(
            with_computed, "json", extract_json_members(F.col("body"), REQUEST_FIELDS)
        )
        .transform(with_computed, "fields", F.expr(f"struct({fields_sql})"))
        .transform(with_computed, "reason", reason)
        .selectExpr(
            "request_id",
            *keep,
            "reason IS NULL AS valid",
            "reason",
            *(
                f"if(reason IS NULL, fields.{name}, NULL) AS {name}"
                for name in REQUEST_FIELDS
            ),
        )
    )


def get_valid_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the valid, deduplicated requests with their nine parsed fields."""
    return validate_requests(requests, keep).filter("valid").drop("valid", "reason")


def _validated_field_sql(field_name: str) -> str:
    """Build SQL for a field's value; null if it is invalid, or required but missing."""
    value_sql = f"json.{field_name}.value"
    if field_name in REQUEST_FLAG_FIELDS:
        integer_sql = (
            f"if({value_sql} = rint({value_sql}), try_cast({value_sql} AS int), NULL)"
        )
        return f"if(json.{field_name} IS NULL, 0, {integer_sql})"
    return value_sql
