"""Reader for CSV files where row order matters and column order can vary between files.

Spark's CSV reader provides no row numbers and applies one file's header to every file in a scan,
so these files are read as text and split into records instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lead,
    left,
    length,
    lit,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from lampboard.functions.csv_text import (
    parse_csv_record,
    strip_bom,
    has_unclosed_quote,
    get_field_by_name,
    is_valid_record,
)
from lampboard.operators.key_sets import KeySet
from lampboard.schemas import LANDING_SCHEMAS
from lampboard.sources.blocks import (
    BLOCK_KEY,
    block_window,
    file_window,
    concat_segments,
    read_segments,
    sum_preceding,
)
from lampboard.sources.parsing import parse_status_columns, with_parsed_columns
from lampboard.storage import files
from lampboard.storage.scratch import materialize

# Each record is assembled in a single task. Quotes further apart than this count as unmatched.
MAX_RECORD_LINES = 100_000

_LINE_KEY = ["file", "piece"]


def parse_records(lines_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Replace ``header`` and ``line`` with one string column per entry in ``headers``.

    A row is readable if both are valid RFC 4180 records and the line has no more fields than the
    header. Missing and empty fields become null; values such as ``NA`` are kept as strings.
    """
    passthrough_cols = [
        name for name in lines_df.columns if name not in ("header", "line")
    ]
    header_names = col("names")
    fields = col("fields")
    is_readable = coalesce(array_size(fields) <= array_size(header_names), lit(False))
    return with_parsed_columns(
        lines_df,
        names=parse_csv_record(strip_bom(col("header"))),
        fields=parse_csv_record(col("line")),
    ).select(
        *passthrough_cols,
        *(
            when(is_readable, get_field_by_name(header, header_names, fields)).alias(
                name
            )
            for name, header in headers.items()
        ),
        *parse_status_columns(is_readable, col("line")),
    )


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read UTF-8 CSV files into the ``local_lines`` schema: ``(path, row_ord, header, line)``.

    The first record that ``split_records`` finds in each file is used as its header.
    """
    if not paths:
        return spark.createDataFrame([], LANDING_SCHEMAS["local_lines"])
    uri_by_path = {path: files.qualified_uri(spark, path) for path in paths}
    path_by_uri = {uri: path for path, uri in uri_by_path.items()}
    records_df = split_records(spark, list(path_by_uri.values()))
    headers_df = records_df.groupBy("file").agg(
        F.min("row_ord").alias("header_ord"), min_by("line", "row_ord").alias("header")
    )
    paths_df = spark.createDataFrame(
        list(uri_by_path.items()), "path string, file string"
    )
    return (
        records_df.join(
            materialize(paths_df.join(headers_df, "file"), "csv-headers"), "file"
        )
        .filter(col("row_ord") > col("header_ord"))
        .select("path", "row_ord", "header", "line")
    )


def split_records(
    spark: SparkSession,
    paths: Sequence[str],
    max_lines: int = MAX_RECORD_LINES,
    with_block: bool = False,
) -> DataFrame:
    """Read files in blocks and return one ``(file, row_ord, line)`` row per CSV record.

    ``row_ord`` is the zero-based number of the record's first line. Blank lines are skipped.
    A quoted field may contain line breaks if it is properly closed within ``max_lines``. Otherwise
    only its first line becomes a malformed record, and parsing resumes on the next line.
    Shuffling is mostly limited to multiline records. ``with_block`` adds a ``block`` column with
    the file offset of the block in which the record starts.
    """
    # A line without quotes can't open or close a field, so only lines with quotes are parsed here.
    lines_df = read_segments(
        spark,
        paths,
        "\n",
        opens=lambda text: text.contains('"') & has_unclosed_quote(text),
        stays_open=lambda text: ~text.contains('"')
        | has_unclosed_quote(_as_quoted_continuation(text)),
        closes=lambda text: text.contains('"')
        & is_valid_record(_as_quoted_continuation(_strip_carriage_return(text))),
    )
    records_df = lines_df.select(*BLOCK_KEY, col("piece").alias("row_ord"), "text")
    if not lines_df.filter("opens").isEmpty():
        multiline_keys = KeySet(
            _find_multiline_records(lines_df, max_lines), "spanned-lines", on=_LINE_KEY
        )
        single_line_df = multiline_keys.rows_outside(lines_df).select(
            *BLOCK_KEY, "piece", "text"
        )
        lines_by_record = (
            multiline_keys.thin_out(lines_df)
            .join(multiline_keys.table, _LINE_KEY)
            .groupBy("file", "row_ord")
        )
        multiline_df = lines_by_record.agg(
            F.min("block").alias("block"), concat_segments("\n").alias("text")
        )
        records_df = multiline_df.select(*records_df.columns).union(single_line_df)
    line = _strip_carriage_return(col("text"))
    records_df = records_df.select(*BLOCK_KEY, "row_ord", line.alias("line")).filter(
        col("line") != ""
    )
    return records_df if with_block else records_df.drop("block")


def _as_quoted_continuation(text: Column) -> Column:
    """Prepend a quote so that the line parses as the continuation of a quoted field."""
    return concat(lit('"'), text)


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _find_multiline_records(lines_df: DataFrame, max_lines: int) -> DataFrame:
    """Map each line (``piece``) of a multiline record to that record's ``row_ord``.

    A ``stays_open`` line has an even number of quotes, so it can't open a field itself. With those
    lines filtered out, a record is an ``opens`` line immediately followed by a ``closes`` line.
    """
    boundaries_df = materialize(
        lines_df.filter(~col("stays_open")).drop("text"), "quoted-lines"
    )
    boundary = struct("piece", "closes")
    next_boundary = col("partner")
    first_in_block_df = boundaries_df.groupBy(*BLOCK_KEY).agg(
        F.min(boundary).alias("first")
    )
    next_block_df = first_in_block_df.select(
        *BLOCK_KEY, lead("first").over(file_window()).alias("beyond")
    )
    is_paired = (
        col("opens")
        & next_boundary.closes
        & (next_boundary.piece - col("piece") < max_lines)
    )
    paired_df = (
        boundaries_df.join(next_block_df, BLOCK_KEY)
        .withColumn("partner", coalesce(lead(boundary).over(block_window()), "beyond"))
        .withColumn("pairs", is_paired.eqNullSafe(True))
    )
    return _select_record_starts(paired_df).select(
        "file",
        col("piece").alias("row_ord"),
        explode(sequence("piece", next_boundary.piece)).alias("piece"),
    )


def _select_record_starts(boundaries_df: DataFrame) -> DataFrame:
    """Return the boundary lines that start a multiline record.

    A line that closes one record can't also open the next, even if its ``pairs`` flag is set. So
    in a consecutive run of flagged lines, which may span blocks, every other line starts a record.
    """
    counts_df = boundaries_df.withColumn(
        "n_pairs", count_if("pairs").over(block_window())
    )
    count_at_break = F.max(when(~col("pairs"), col("n_pairs"))).over(block_window())
    counts_df = counts_df.withColumn("at_break", count_at_break)
    block_counts_df = (
        counts_df.groupBy(*BLOCK_KEY)
        .max("n_pairs", "at_break")
        .toDF(*BLOCK_KEY, "n_pairs", "at_break")
    )
    preceding_blocks = file_window().rowsBetween(Window.unboundedPreceding, -1)
    count_at_last_break = F.max(col("before") + col("at_break")).over(preceding_blocks)
    run_offsets_df = block_counts_df.withColumn(
        "before", sum_preceding(col("n_pairs"), file_window())
    ).select(
        *BLOCK_KEY,
        (col("before") - zeroifnull(count_at_last_break)).alias("run_before"),
    )
    position_in_run = col("n_pairs") - coalesce("at_break", -col("run_before"))
    return counts_df.join(run_offsets_df, BLOCK_KEY).filter(position_in_run % 2 == 1)
