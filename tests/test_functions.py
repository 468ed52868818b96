"""Tests for column expressions, compared with plain Python on fixed and generated inputs."""

import csv
import io
import re
from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyrisk.functions import cells, csv_text, dates, numbers, text
from tallyrisk.sources.tables import create_literal_df
from tests.support import to_tuples

few_batches = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, values, data_type="string"):
    df = create_literal_df(spark, enumerate(values), f"place int, value {data_type}")
    results = to_tuples(df.select("place", expression(F.col("value")).alias("result")))
    return [result for _, result in sorted(results, key=lambda row: row[0])]


def test_clean_text_keeps_only_ascii_letters(spark):
    cases = {
        "Shop*24 NORTH-end": "shop north end",
        "B\u00c4CKEREI\u00a0Stra\u00dfe": "b ckerei stra e",
        "NETFL\u0130X \u212aiosk": "netfli x kiosk",
        "two\r\nlines\t": "two lines",
        "404": "",
        None: "",
    }
    assert evaluate(spark, text.clean_text, cases) == list(cases.values())


def test_lowercasing_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert evaluate(spark, text.clean_text, ["CAF\u00c9 NETFLIX"]) == [
            "caf netflix"
        ]
    finally:
        locale.setDefault(original_locale)


@few_batches
@given(
    st.lists(
        st.lists(
            st.sampled_from(["bet", "BET", "amazon", "Prime", "x", " ", "*", "7", "\n"])
        ),
        min_size=40,
    )
)
def test_keywords_match_whole_adjacent_words(spark, token_lists):
    texts = ["".join(tokens) for tokens in token_lists]
    padded = [f" {' '.join(re.findall('[a-z]+', value.lower()))} " for value in texts]
    keywords = ["bet", " Amazon-PRIME", "404"]
    actual = evaluate(
        spark, lambda value: text.has_keyword(text.lower_text(value), keywords), texts
    )
    assert actual == [" bet " in value or " amazon prime " in value for value in padded]


def test_parse_number_accepts_only_finite_decimal_literals(spark):
    valid = {
        "+12.5": 12.5,
        "125e-2": 1.25,
        " 0.004 ": 0.004,
        ".5": 0.5,
        "5.": 5.0,
        "1.E+2": 100.0,
    }
    invalid = ["1,204.50", "45.10D", "Infinity", "1e999", "0x1p3", ".", "-", "1e"]
    invalid += ["\t1", "1\n", "\u0661"]
    expected = [*valid.values(), *[None] * len(invalid)]
    assert evaluate(spark, cells.parse_number, [*valid, *invalid]) == expected


def test_parse_timestamp_requires_exact_format_and_valid_datetime(spark):
    valid = ["2025-03-09T02:30:00", "2024-02-29T23:59:59", "0001-01-01T00:00:00"]
    invalid = [
        "2025",
        "2025-03-04 09:30:00",
        "2025-03-04T09:30:00Z",
        "2025-03-04T09:30:00\n",
        "2025-02-29T00:00:00",
        "2025-03-04T24:00:00",
        "2025-03-04T23:59:60",
        "0000-01-01T00:00:00",
    ]
    expected = [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]
    assert evaluate(spark, cells.parse_timestamp, valid + invalid) == expected


def test_missing_value_markers_require_exact_match(spark):
    values = [None, "", "N/A", "nan", " ", "na", "NULL "]
    assert evaluate(spark, cells.is_missing, values) == [True] * 4 + [False] * 3


@few_batches
@given(st.lists(st.datetimes(datetime(1800, 1, 1), datetime(2300, 1, 1)), min_size=20))
def test_date_arithmetic_is_timezone_independent(spark, timestamps):
    dst_transition = datetime(2025, 3, 9, 2, 30)
    timestamps = [*timestamps, dst_transition]

    def build_date_struct(value):
        return F.struct(
            dates.from_epoch_micros(dates.epoch_micros(value)).alias("same"),
            dates.hour_start(value).alias("hour"),
            dates.week_start(value).alias("week"),
            dates.month_from_index(dates.month_index(value)).alias("month"),
            dates.shift_days(value, -30).alias("shifted"),
            dates.elapsed_days(dates.timestamp_literal(dst_transition), value).alias(
                "days"
            ),
        )

    assert [
        tuple(row.values())
        for row in evaluate(spark, build_date_struct, timestamps, "timestamp_ntz")
    ] == [
        (
            ts,
            ts.replace(minute=0, second=0, microsecond=0),
            ts.date() - timedelta(ts.weekday()),
            date(ts.year, ts.month, 1),
            ts - timedelta(30),
            abs(ts - dst_transition).days * (1 if ts > dst_transition else -1),
        )
        for ts in timestamps
    ]


def test_arithmetic_preserves_nulls_and_avoids_division_by_zero(spark):
    values = [None, -3, 0, 4]

    def evaluate_ints(expression):
        return evaluate(spark, expression, values, "bigint")

    assert evaluate_ints(lambda value: numbers.safe_divide(F.lit(2), value)) == [
        None,
        None,
        None,
        0.5,
    ]
    assert evaluate_ints(lambda value: numbers.clip_lower(value, 1)) == [None, 1, 1, 4]
    assert evaluate_ints(lambda value: numbers.clip_upper(value, 1)) == [None, -3, 0, 1]
    assert evaluate_ints(lambda value: numbers.floor_divide(value, 2)) == [
        None,
        -2,
        0,
        2,
    ]
    assert evaluate_ints(lambda value: numbers.to_flag(value >= 0)) == [0, 0, 1, 1]


def split_csv(content):
    records = csv_text.csv_records(csv_text.sanitize_csv(content))
    return F.transform(
        records, lambda row: F.transform(csv_text.csv_cells(row), csv_text.unquote)
    )


@few_batches
@given(
    st.lists(
        st.lists(st.lists(st.text('ab, "\\\r\n', max_size=5), min_size=1)), min_size=20
    ),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_parsing_round_trips_csv_writer_output(spark, tables, line_end):
    files = []
    for table in tables:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end).writerows(table)
        files.append(f"\ufeff{line_end}{buffer.getvalue()}{line_end}")
    assert evaluate(spark, split_csv, files) == tables


def test_malformed_quoting_yields_no_records(spark):
    # Synthetic files, deliberately malformed.
    files = ['a\n"open', 'a\n"shut"x', 'a\nin"side"', None]
    assert evaluate(spark, split_csv, files) == [[]] * len(files)


def test_large_files_and_cells_are_parsed_without_truncation(spark):
    long_quoted_cell = '"' + 'x""' * 50_000 + '"'
    (records,) = evaluate(spark, split_csv, ["a,b\r\n" * 50_000 + long_quoted_cell])
    assert len(records) == 50_001 and records[-1] == ['x"' * 50_000]
