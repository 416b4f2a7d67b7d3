"""Split a file holding one large JSON object or array into smaller ones for parallel parsing.

The file is read as comma-delimited segments. A comma separates two top-level members if it is
outside any string and at nesting depth 1, as determined by running counts of quotes and brackets.
"""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lag,
    length,
    lit,
    max_by,
    octet_length,
    regexp_replace,
    struct,
    translate,
    when,
    zeroifnull,
)

from lampboard.functions.csv_text import strip_bom
from lampboard.session import size_setting
from lampboard.sources.blocks import (
    BLOCK_KEY,
    block_window,
    file_window,
    concat_segments,
    read_segments,
    sum_preceding,
)
from lampboard.storage import files
from lampboard.storage.scratch import materialize

OBJECT, ARRAY = "{}", "[]"
MEMBERS_PER_PART = 2_000
# A missing quote or bracket turns the rest of the file into one member, so cap the size per task.
MAX_PART_BYTES = 2**26

# Up to this size, parsing a file in one task is faster than computing its split points.
_MAX_UNSPLIT_FILE_BYTES = 2**22
# File size minus the size of the segments and their delimiters when the file has a trailing comma,
# for which the reader emits no segment. The reader also skips a three-byte byte order mark.
_TRAILING_COMMA_BYTES = (1, 4)


def read_json_file(spark: SparkSession, path: str, brackets: str) -> DataFrame:
    """Read a JSON file like ``split_json``, but return a small file as a single part."""
    max_unsplit_bytes = min(
        size_setting(spark, "spark.sql.files.maxPartitionBytes"),
        _MAX_UNSPLIT_FILE_BYTES,
    )
    if not 0 < files.get_size_bytes(spark, path) <= max_unsplit_bytes:
        return split_json(spark, path, brackets)
    return spark.read.text(files.literal(path), wholetext=True).select(
        lit(0).cast("long").alias("first_member"),
        strip_bom(col("value")).alias("content"),
    )


def split_json(
    spark: SparkSession,
    path: str,
    brackets: str,
    members_per_part: int = MEMBERS_PER_PART,
) -> DataFrame:
    """Split the ``OBJECT`` or ``ARRAY`` at ``path`` into ``(first_member, content)`` parts.

    The file is valid JSON if and only if every ``content`` is. A part larger than
    ``MAX_PART_BYTES`` is treated as malformed and truncated to an invalid excerpt.
    """
    open_bracket, close_bracket = brackets
    segments_df = _number_members(
        read_segments(spark, [path], ",", step=_state_transition)
    )
    first_member = col("member") - col("member") % members_per_part
    segments_df = materialize(
        segments_df.select(first_member.alias("first_member"), "piece", "text"),
        "members",
    )

    part_stats_df = segments_df.groupBy("first_member").agg(
        F.sum(octet_length("text") + 1).alias("n_bytes"),
        F.min("piece").alias("first_piece"),
    )
    part_stats_df = materialize(part_stats_df, "extents")
    last_part_start, total_bytes = part_stats_df.agg(
        F.max("first_member"), F.sum("n_bytes") - 1
    ).first()
    if last_part_start is None:
        return spark.createDataFrame([(0, "")], "first_member long, content string")
    is_within_limit = col("n_bytes") <= MAX_PART_BYTES
    parts_df = (
        segments_df.join(part_stats_df, "first_member")
        .filter(is_within_limit | (col("piece") == col("first_piece")))
        .groupBy("first_member", is_within_limit.alias("fits"))
        .agg(concat_segments(",").alias("text"))
    )
    trailing_comma = (
        ","
        if files.get_size_bytes(spark, path) - total_bytes in _TRAILING_COMMA_BYTES
        else ""
    )
    suffix = when(col("first_member") < last_part_start, close_bracket).otherwise(
        trailing_comma
    )
    content = concat(
        when(col("first_member") > 0, open_bracket).otherwise(""),
        "text",
        when(col("fits"), suffix).otherwise("…"),
    )
    # A missing member next to a comma is invalid, but would parse as an empty part after the split.
    is_missing_member = lit(last_part_start > 0) & content.rlike(
        rf"\A\s*+\{open_bracket}\s*+\{close_bracket}\s*+\z"
    )
    return parts_df.select(
        "first_member", when(is_missing_member, ",").otherwise(content).alias("content")
    )


def _state_transition(text: Column) -> Column:
    """Compute how a segment changes the parser state.

    ``flips`` is 1 if an odd number of unescaped quotes toggles the in-string state. ``if_outside``
    and ``if_inside`` are the changes in nesting depth when the segment starts outside or inside a
    string. A segment never starts within an escape sequence, since a comma can't be escaped.
    """

    def count_net_brackets(tokens: Column) -> Column:
        return length(translate(tokens, '"]}', "")) - length(
            translate(tokens, '"[{', "")
        )

    tokens = regexp_replace(text, r'(?s)[^\\"\[\]{}]++|\\.?', "")
    unquoted_tokens = regexp_replace(tokens, r'"[^"]*+"?', "")
    return struct(
        (length(translate(tokens, "[]{}", "")) % 2).alias("flips"),
        count_net_brackets(unquoted_tokens).alias("if_outside"),
        (count_net_brackets(tokens) - count_net_brackets(unquoted_tokens)).alias(
            "if_inside"
        ),
    )


def _accumulate_transitions(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace ``step`` with the cumulative transition over ``window``, including the current row."""
    transition = col("step")
    is_flipped = col("turned")

    def sum_depth_changes(field: str, flipped_field: str) -> Column:
        depth_change = when(is_flipped, transition[flipped_field]).otherwise(
            transition[field]
        )
        return F.sum(depth_change).over(window).alias(field)

    flips = ((is_flipped.cast("int") + transition.flips) % 2).alias("flips")
    cumulative = struct(
        flips,
        sum_depth_changes("if_outside", "if_inside"),
        sum_depth_changes("if_inside", "if_outside"),
    )
    transitions_df = transitions_df.withColumn(
        "turned", sum_preceding(transition.flips, window) % 2 == 1
    )
    return transitions_df.withColumn("step", cumulative).drop("turned")


def _number_members(segments_df: DataFrame) -> DataFrame:
    """Add ``member``, the zero-based index of the top-level member containing each segment."""
    transition = col("step")
    start_state = col("start")
    segments_df = materialize(
        _accumulate_transitions(segments_df, block_window()), "nesting"
    )
    block_ends_df = segments_df.groupBy(*BLOCK_KEY).agg(
        max_by("step", "piece").alias("step")
    )
    block_starts_df = _accumulate_transitions(block_ends_df, file_window()).select(
        *BLOCK_KEY, lag(transition).over(file_window()).alias("start")
    )

    start_flips = zeroifnull(start_state.flips)
    depth_change = when(start_flips == 1, transition.if_inside).otherwise(
        transition.if_outside
    )
    is_member_end = (start_flips == transition.flips) & (
        zeroifnull(start_state.if_outside) + depth_change == 1
    )
    flagged_df = segments_df.join(
        materialize(block_starts_df, "block-states"), BLOCK_KEY
    )
    flagged_df = flagged_df.withColumn("ends", is_member_end.cast("int"))

    block_counts_df = flagged_df.groupBy(*BLOCK_KEY).agg(F.sum("ends").alias("n_ends"))
    block_offsets_df = block_counts_df.select(
        *BLOCK_KEY, sum_preceding(col("n_ends"), file_window()).alias("earlier")
    )
    joined_df = flagged_df.join(
        materialize(block_offsets_df, "block-members"), BLOCK_KEY
    )
    return joined_df.withColumn(
        "member", col("earlier") + sum_preceding(col("ends"), block_window())
    )
