"""Read multiline CSV records regardless of input split boundaries.

A split alone does not show whether it starts inside a quoted field. Each line containing a quote
is therefore evaluated for both starting states, and per-split aggregates determine each split's
initial state. Only the lines of multiline records are shuffled for reassembly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrisk.operators.frames import alias_columns
from tallyrisk.operators.joins import lookup_join, sparse_join
from tallyrisk.sources.workspace import materialise_as_parquet

# Matches zero or more complete fields followed by an unterminated quoted field.
_ENDS_IN_QUOTES = r'\A(?:(?:(?:"[^"]*+")++(?!")|(?!"))[^,]*+,)*+(?:"[^"]*+")*+"[^"]*+\z'
_SPLIT = ["file", "split"]
_LINE = ["file", "line_no"]


def ends_in_quotes(line: Column) -> Column:
    """Return whether a line ends inside a quoted field, assuming that it starts a record."""
    return line.contains('"') & line.rlike(_ENDS_IN_QUOTES)


def read_records(spark: SparkSession, paths: Sequence[str], line_sep: str) -> DataFrame:
    """Return `file`, `place` and `text` for each non-header record, without its line terminator."""
    lines_df = _add_line_numbers(_read_lines(spark, paths, line_sep))
    multiline_df = _get_multiline_record_lines(_find_quote_transitions(lines_df))
    lines_df = lines_df.select(
        *_LINE, "header_no", F.struct("split", "row").alias("place"), "text"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"]
    reassembled_df = (
        sparse_join(lines_df, multiline_df, _LINE)
        .groupBy("file", "first_no", "header_no")
        .agg(
            *alias_columns(
                place=F.min("place"), text=F.array_join(sorted_lines, line_sep[-1])
            )
        )
        .withColumnRenamed("first_no", "line_no")
    )
    records_df = sparse_join(lines_df, multiline_df, _LINE, "left_anti").unionByName(
        reassembled_df
    )
    if line_sep == "\r\n":
        records_df = records_df.withColumn(
            "text", F.regexp_replace("text", r"\r\z", "")
        )
    return records_df.filter("line_no > header_no AND text != ''").select(
        "file", "place", "text"
    )


def _read_lines(spark: SparkSession, paths: Sequence[str], line_sep: str) -> DataFrame:
    """Read lines and flag whether each one ends inside a quoted field.

    `opens` assumes that the line starts outside quotes, and `stays` that it starts inside them.
    """
    line = F.col("value")
    lines_df = spark.read.text(list(paths), lineSep=line_sep[-1]).select(
        *alias_columns(
            file=F.col("_metadata.file_path"),
            split=F.col("_metadata.file_block_start"),
            row=F.monotonically_increasing_id(),
            text=line,
            filled=~line.isin("", line_sep[:-1]),
            opens=ends_in_quotes(line),
            stays=~line.contains('"') | ends_in_quotes(F.concat(F.lit('"'), line)),
        )
    )
    return materialise_as_parquet(lines_df, "csv-lines")


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add `line_no`, along with the line numbers of each file's header and last line."""
    file_window = Window.partitionBy("file")
    non_empty_row_id = F.when(F.col("filled"), F.col("row"))
    splits_df = (
        lines_df.groupBy(*_SPLIT)
        .agg(
            *alias_columns(
                lines=F.count("*"),
                last_row=F.max("row"),
                first_filled=F.min(non_empty_row_id),
            )
        )
        .withColumn(
            "shift",
            F.sum("lines").over(file_window.orderBy("split")) - F.col("last_row"),
        )
        .withColumn(
            "header_no", F.min(F.col("first_filled") + F.col("shift")).over(file_window)
        )
        .select(
            *_SPLIT,
            "shift",
            "header_no",
            F.sum("lines").over(file_window).alias("last_no")
        )
    )
    return lookup_join(lines_df, splits_df, _SPLIT).withColumn(
        "line_no", F.expr("row + shift")
    )


def _find_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Return the first and last lines of multiline records, with `inside` true for the first.

    A line toggles the quote state, resets it to a fixed value, or leaves it unchanged. The state
    is therefore the parity of the running toggle count plus an offset set by the latest reset.
    """
    split_window = Window.partitionBy(*_SPLIT).orderBy("line_no")
    prior_splits_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reset_offset = F.when(F.expr("opens = stays"), F.expr("int(opens) - flips"))
    quote_events_df = materialise_as_parquet(
        lines_df.filter("opens OR NOT stays")
        .select(*_SPLIT, "line_no", "last_no", "opens", "stays")
        .withColumn("flips", F.count_if(F.expr("opens != stays")).over(split_window))
        .withColumn(
            "offset", F.last(reset_offset, ignorenulls=True).over(split_window)
        ),
        "csv-quotes",
    )
    prior_offset = F.last(F.col("offset") - F.col("before"), ignorenulls=True).over(
        prior_splits_window
    )
    initial_states_df = (
        quote_events_df.groupBy(*_SPLIT)
        .agg(*alias_columns(flips=F.max("flips"), offset=F.max_by("offset", "line_no")))
        .withColumn(
            "before", F.coalesce(F.sum("flips").over(prior_splits_window), F.lit(0))
        )
        .select(
            *_SPLIT,
            (F.coalesce(prior_offset, F.lit(0)) + F.col("before")).alias("entry")
        )
    )
    return (
        lookup_join(quote_events_df, initial_states_df, _SPLIT)
        .withColumn("inside", (F.coalesce("offset", "entry") + F.col("flips")) % 2 == 1)
        .withColumn(
            "was_inside",
            F.coalesce(F.lag("inside").over(split_window), F.col("entry") % 2 == 1),
        )
        .filter("inside != was_inside")
    )


def _get_multiline_record_lines(transitions_df: DataFrame) -> DataFrame:
    """Map each line of a multiline record to the record's first line number, `first_no`."""
    split_window = Window.partitionBy(*_SPLIT).orderBy("line_no")
    next_split_transition = F.lead(F.min("line_no")).over(
        Window.partitionBy("file").orderBy("split")
    )
    next_transitions_df = transitions_df.groupBy(*_SPLIT).agg(
        next_split_transition.alias("next_no")
    )
    line_no = F.explode(F.sequence("first_no", "end_no")).alias("line_no")
    return (
        lookup_join(transitions_df, next_transitions_df, _SPLIT)
        .withColumn(
            "end_no",
            F.coalesce(F.lead("line_no").over(split_window), "next_no", "last_no"),
        )
        .filter("inside")
        .withColumnRenamed("line_no", "first_no")
        .select("file", "first_no", line_no)
    )
