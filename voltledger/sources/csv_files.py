"""Parse incoming CSV files: Latin-1, semicolon-delimited, optional quotes, one reading per line.

Spark's CSV reader applies one header to all files and truncates rows with extra fields. Here,
column order varies by file, and a row with extra fields invalidates the whole file. Files are
therefore read as text and parsed with column expressions, in *chunks* built in one of two ways:

* A small file is a single chunk, validated and numbered in one pass without a shuffle.
* A large file is read in line-aligned splits, one chunk each. Chunks get their file's header,
  maximum field count and their own row offset from a summary with one row per split.

Each chunk has ``file_name``, the file's ``header`` fields and maximum field count (``widest``),
consecutive data ``lines``, their row offset (``rows_before``), and an ``is_first`` chunk flag.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    array_remove,
    col,
    concat,
    decode,
    explode,
    get,
    greatest,
    lit,
    min_by,
    nvl,
    posexplode_outer,
    replace,
    size,
    split,
    transform,
    when,
)

from voltledger.functions.text import count_fields, concat_matching_names, split_fields
from voltledger.operators.lookup import join_lookup
from voltledger.schema import RAW_FIELDS
from voltledger.scratch import materialize

ENCODING = "ISO-8859-1"
# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")


def is_accepted_file(file_name: Column) -> Column:
    """Check whether an inbox-relative path is a top-level, non-hidden ``.csv`` file."""
    return (
        file_name.endswith(".csv")
        & ~file_name.startswith(".")
        & ~file_name.contains("/")
    )


def files_to_chunks(files_df: DataFrame) -> DataFrame:
    """Convert each file (``file_name``, ``file_bytes``) to a single chunk."""
    return files_df.select("file_name", _non_blank_lines().alias("all")).select(
        "file_name",
        split_fields(get("all", 0)).alias("header"),
        _max_field_count("all").alias("widest"),
        F.slice("all", 2, size("all")).alias("lines"),
        lit(0).cast("long").alias("rows_before"),
        lit(True).alias("is_first"),
    )


def splits_to_chunks(splits_df: DataFrame) -> DataFrame:
    """Convert each split (``file_name``, ``split_start``, ``file_bytes``) to a chunk."""
    split_keys = ["file_name", "split_start"]
    lines_df = materialize(
        splits_df.select(*split_keys, _non_blank_lines().alias("all"))
    )
    file_window = Window.partitionBy("file_name")
    n_lines = col("n_lines")
    header_line = min_by("first_line", when(n_lines > 0, col("split_start"))).over(
        file_window
    )
    summary_df = lines_df.select(
        *split_keys,
        size("all").alias("n_lines"),
        get("all", 0).alias("first_line"),
        _max_field_count("all").alias("widest"),
    ).select(
        *split_keys,
        split_fields(header_line).alias("header"),
        F.max("widest").over(file_window).alias("widest"),
        (F.sum(n_lines).over(file_window.orderBy("split_start")) - n_lines).alias(
            "lines_before"
        ),
    )
    is_after_header = col("lines_before") > 0
    return join_lookup(lines_df, summary_df, split_keys, even_keys=True).select(
        *("file_name", "header", "widest"),
        F.slice("all", when(is_after_header, 1).otherwise(2), size("all")).alias(
            "lines"
        ),
        greatest(col("lines_before") - 1, lit(0)).alias("rows_before"),
        (col("split_start") == 0).alias("is_first"),
    )


def parse_rows_with_status(chunks_df: DataFrame) -> DataFrame:
    """Parse valid files into numbered data rows, mapping raw fields by header name.

    The file's ``status`` is set on one row per file. A file that yields no data rows gets a
    placeholder row with its status and a null ``row_no``.
    """
    field_positions = array(
        *[array_position("header", name).cast("int") - 1 for name in RAW_FIELDS]
    )
    valid_lines = when(_file_status() == "read", col("lines"))

    def extract_field(index: int) -> Column:
        value = get("fields", col("places")[index])
        return when(~value.isin(*NULL_TOKENS), value)

    return (
        chunks_df.select("*", field_positions.alias("places"))
        .select("*", posexplode_outer(valid_lines).alias("index", "line"))
        .withColumn("fields", split_fields(col("line")))
        .select(
            "file_name",
            (col("rows_before") + col("index") + 1).alias("row_no"),
            *[
                extract_field(index).alias(name.lower())
                for index, name in enumerate(RAW_FIELDS)
            ],
            when(col("is_first") & (nvl("index", lit(0)) == 0), _file_status()).alias(
                "status"
            ),
        )
    )


def select_data_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the data rows from :func:`parse_rows_with_status`, without the status column."""
    return parsed_df.filter(col("row_no").isNotNull()).drop("status")


def skipped_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files skipped by :func:`parse_rows_with_status`, with the reason."""
    return parsed_df.filter(col("status") != "read").select("file_name", "status")


def build_file_report(listing_df: DataFrame, chunks_df: DataFrame) -> DataFrame:
    """Report each listed file's ``status`` and, if it was read, row counts and missing columns."""
    short_lines = F.filter("lines", lambda line: count_fields(line) < size("header"))
    missing_columns = concat_matching_names(
        {name: ~array_contains("header", name) for name in RAW_FIELDS}
    )
    file_stats_df = (
        chunks_df.groupBy("file_name", "header", "widest")
        .agg(
            F.sum(size("lines")).alias("n_rows"),
            F.sum(size(short_lines)).alias("n_short_rows"),
        )
        .withColumn("missing_columns", missing_columns)
    )
    status = when(is_accepted_file(col("file_name")), _file_status()).otherwise(
        "ignored"
    )
    return listing_df.join(file_stats_df, "file_name", "left").select(
        "file_name",
        status.alias("status"),
        *listing_df.drop("file_name").columns,
        *[
            when(status == "read", col(name)).alias(name)
            for name in ("n_rows", "n_short_rows", "missing_columns")
        ],
    )


def _non_blank_lines() -> Column:
    """Return non-empty lines via a one-row generator, so Spark won't inline it into filters."""
    text = concat(decode("file_bytes", ENCODING), lit("\n"))
    lines = array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")
    return explode(array(lines))


def _max_field_count(lines_col: str) -> Column:
    return array_max(transform(lines_col, count_fields))


def _file_status() -> Column:
    return (
        when(col("header").isNull(), "empty")
        .when(col("widest") > size("header"), "malformed")
        .otherwise("read")
    )
