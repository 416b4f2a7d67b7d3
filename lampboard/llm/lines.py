"""Deduplicate individual lines and runs of lines across a corpus, keeping the first occurrence.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum line hash in each window of
lines as a fingerprint, so two runs that match for a full window are guaranteed to share one.
Matches are extended in both directions and merged into runs, each with its source location.
Shorter duplicates are found among the remaining lines, by first occurrence of each 128-bit hash.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from lampboard.llm.frames import (
    DOC_KEY,
    Scratch,
    annotate,
    document_key,
    doc_id_from_key,
    configure_session,
    store,
    unique_column_name,
    with_struct_fields,
)
from lampboard.llm.words import (
    changes,
    concat_ranges,
    split_batches,
    run_starts_and_lengths,
    to_utf8_bytes,
)
from lampboard.operators.joins import join_summary

# Minimum run length, in lines, that winnowing detects.
_WINNOW_WINDOW = 3
_HASHED_SCHEMA = "doc long, variant long, hashes array<binary>"
_WINNOWED_SCHEMA = "doc long, variant long, fingerprint long, line long, reach long, around array<binary>"
_CLEANED_TYPE = pa.struct(
    {"text": pa.string(), "n_lines": pa.int64(), "removed_lines": pa.list_(pa.int64())}
)


def remove_repeated_lines(docs: DataFrame, min_run: int = 1) -> DataFrame:
    """Remove runs of at least ``min_run`` lines that already occur earlier in the input.

    Earlier means in a document with a smaller ``doc_id`` or earlier in the same document, so the
    first occurrence is kept. Lines are split on line feeds and compared with surrounding whitespace
    stripped. Blank lines neither count toward nor break a run, and are kept or removed with the
    preceding line.

    Returns ``docs`` with the cleaned ``text``, ``n_lines`` (the number of non-blank lines) and
    ``removed_lines`` (0-based indices of the removed lines, with blank lines counted). Null text
    stays null. Duplicate rows are cleaned identically and are not deduplicated against each other.
    Different texts with the same id are ordered by hash, and null ids sort last.

    ``repeated_runs`` records the source of each duplicated passage: the ``n_lines`` lines from
    ``start`` match those of ``source_id`` from ``source_start``, counting only non-blank lines. A
    run has at least ``max(3, min_run)`` lines, and continues as long as each window of that size
    has its first occurrence in that source passage.
    """
    cleaned_col = unique_column_name(docs, "cleaned")

    def build_columns(repeats: Column, _: list[str]) -> Column:
        runs = coalesce(repeats.runs, array()).alias("repeated_runs")
        return struct(_remove_runs(repeats, min_run).alias(cleaned_col), runs)

    annotated = annotate(docs, _find_repeated_runs(docs, min_run), build_columns)
    return with_struct_fields(annotated, col(cleaned_col)).drop(cleaned_col)


def drop_repeated_lines(
    docs: DataFrame, min_run: int = 1, length: str | None = None
) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop rows that lose every line.

    If ``length`` names a column, it is set to the new character count wherever the text changes.
    """
    cleaned_col = unique_column_name(docs, "cleaned")
    cleaned = annotate(
        docs,
        _find_repeated_runs(docs, min_run),
        lambda repeats, _: struct(_remove_runs(repeats, min_run).alias(cleaned_col)),
    )
    text = col(cleaned_col)["text"]
    n_removed = size(col(cleaned_col)["removed_lines"])
    filtered = cleaned.filter(
        (n_removed == 0) | (n_removed < col(cleaned_col)["n_lines"])
    )
    if length is not None:
        new_length = when(n_removed > 0, F.length(text)).otherwise(col(length))
        filtered = filtered.withColumn(length, new_length)
    return filtered.withColumn("text", text).drop(cleaned_col)


def _find_repeated_runs(docs: DataFrame, min_run: int) -> DataFrame:
    """Return the long ``runs`` and short-run ``starts`` of each document with duplicate lines."""
    if min_run < 1:
        raise ValueError("A run needs at least one line.")
    configure_session(docs.sparkSession)
    texts = docs.select(*document_key(), "text")
    with Scratch(docs.sparkSession) as scratch:
        line_hashes = scratch.store(
            texts.mapInArrow(_hash_lines, _HASHED_SCHEMA), "line-hashes"
        )
        line_hashes = line_hashes.filter(size("hashes") >= min_run)
        repeats = _find_long_runs(line_hashes, max(min_run, _WINNOW_WINDOW), scratch)
        if min_run < _WINNOW_WINDOW:
            repeats = _with_short_runs(
                line_hashes, scratch.store(repeats, "long-runs"), min_run
            )
        else:
            repeats = repeats.withColumn("starts", array().cast("array<long>"))
        return store(repeats, "lines")


def _find_long_runs(line_hashes: DataFrame, window: int, scratch: Scratch) -> DataFrame:
    """Find each document's ``runs`` of at least ``window`` lines that also occur earlier."""
    winnowed = line_hashes.mapInArrow(partial(_winnow, window=window), _WINNOWED_SCHEMA)
    fingerprints = scratch.store(winnowed, "fingerprints")
    repeated_fingerprints = (
        fingerprints.groupBy("fingerprint").count().filter("count > 1")
    )
    matches = join_summary(
        fingerprints, repeated_fingerprints.select("fingerprint"), "fingerprint"
    )
    runs = scratch.store(_extend_matches(matches, window), "line-runs")
    location = struct(*DOC_KEY, "start")
    first_occurrences = runs.groupBy("fingerprint", "run").agg(
        F.min(location).alias("earliest")
    )
    joined = join_summary(runs, first_occurrences, ["fingerprint", "run"])
    duplicates = joined.filter(location > col("earliest"))
    return _merge_consecutive_windows(
        duplicates.select(*DOC_KEY, "start", "earliest").distinct(), window
    )


def _merge_consecutive_windows(windows: DataFrame, length: int) -> DataFrame:
    """Merge ``windows`` that are consecutive in both the document and their ``earliest`` source."""
    source = col("earliest")
    match = struct(
        source.doc, source.variant, (source.start - col("start")).alias("shift")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY).orderBy("match", "start")
    )
    first_start = F.min("start")
    last_start = F.max("start")
    run = struct(
        first_start.alias("start"),
        (last_start - first_start + length).alias("n_lines"),
        doc_id_from_key(col("match.doc")).alias("source_id"),
        (first_start + col("match.shift")).alias("source_start"),
    )
    return (
        windows.withColumn(
            "match", match.cast("struct<doc: long, variant: long, shift: long>")
        )
        .withColumn("stretch", col("start") - row_number)
        .groupBy(*DOC_KEY, "match", "stretch")
        .agg(run.alias("run"))
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list("run")).alias("runs"))
    )


def _with_short_runs(
    line_hashes: DataFrame, long_runs: DataFrame, length: int
) -> DataFrame:
    """Add the ``starts`` of duplicate runs of ``length`` lines not contained in a long run.

    Anything inside a long run is a known duplicate, so only the rest can be a first occurrence.
    First occurrences are joined back to their documents, where every other start is a duplicate.
    This lets copies of a frequent line be aggregated map-side instead of skewing a join.
    """

    def starts_except(excluded_starts: Column) -> Column:
        all_starts = sequence(lit(0), col("n_lines") - length)
        return array_except(all_starts, coalesce(excluded_starts, array()))

    def run_at(start: Column) -> Column:
        run = concat(
            *(get("hashes", (start + offset).cast("int")) for offset in range(length))
        )
        return struct(start.alias("start"), run.alias("run"))

    def starts_in(run: Column) -> Column:
        return sequence(run.start, run.start + run.n_lines - length)

    hashes_with_counts = line_hashes.withColumn("n_lines", size("hashes").cast("long"))
    candidate_starts = starts_except(flatten(transform("runs", starts_in)))
    first_occurrences = (
        hashes_with_counts.join(long_runs, DOC_KEY, "left")
        .select(*DOC_KEY, inline(transform(candidate_starts, run_at)))
        .groupBy("run")
        .agg(F.min(struct(*DOC_KEY, "start")).alias("earliest"))
        .select("earliest.*")
        .groupBy(*DOC_KEY)
        .agg(collect_list("start").alias("firsts"))
    )
    line_counts = hashes_with_counts.select(*DOC_KEY, "n_lines").distinct()
    joined = line_counts.join(long_runs, DOC_KEY, "left").join(
        first_occurrences, DOC_KEY, "left"
    )
    duplicate_starts = array_except(
        candidate_starts, coalesce("firsts", array())
    ).alias("starts")
    return joined.select(*DOC_KEY, "runs", duplicate_starts).filter(
        "runs IS NOT NULL OR size(starts) > 0"
    )


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``hashes`` of each text's non-blank lines, with surrounding whitespace stripped."""
    for batch in split_batches(batches):
        lines_per_doc = [
            list(filter(None, map(bytes.strip, text.split(b"\n"))))
            for text in to_utf8_bytes(batch["text"])
        ]
        digests = [list(map(xxhash.xxh3_128_digest, lines)) for lines in lines_per_doc]
        hashes = pa.array(digests, pa.list_(pa.binary()))
        yield pa.record_batch(
            {**{name: batch[name] for name in DOC_KEY}, "hashes": hashes}
        )


def _winnow(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Yield a fingerprint for each line whose hash is the leftmost minimum of a window.

    ``around`` holds the line hashes of all windows that selected the fingerprint, starting
    ``reach`` lines before its ``line``.
    """
    for batch in batches:
        n_lines = batch["hashes"].value_lengths().to_numpy().astype(np.int64)
        n_windows = np.maximum(n_lines - window + 1, 0)
        if not n_windows.any():
            continue
        digests = batch["hashes"].flatten()
        hashes = np.frombuffer(b"".join(digests.to_numpy(zero_copy_only=False)), "<i8")[
            ::2
        ]
        row_indices = np.repeat(np.arange(len(batch)), n_windows)
        doc_offsets = (np.cumsum(n_lines) - n_lines)[row_indices]
        window_starts = doc_offsets + concat_ranges(n_windows)
        min_indices = window_starts + np.lib.stride_tricks.sliding_window_view(
            hashes, window
        )[window_starts].argmin(1)
        group_starts, group_sizes = run_starts_and_lengths(changes(min_indices))
        context_sizes = group_sizes + window - 1
        context_hashes = digests.take(
            np.repeat(window_starts[group_starts], context_sizes)
            + concat_ranges(context_sizes)
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(row_indices[group_starts])
                    for name in DOC_KEY
                },
                "fingerprint": hashes[min_indices[group_starts]],
                "line": (min_indices - doc_offsets)[group_starts],
                "reach": (min_indices - window_starts)[group_starts],
                "around": pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(context_sizes)), context_hashes
                ),
            }
        )


def _extend_matches(matches: DataFrame, length: int) -> DataFrame:
    """Explode each matched fingerprint into every window of ``length`` lines that selected it.

    Two locations match where their windows are equal. Grouping by window finds each location's
    earliest match without a pairwise self-join on frequent lines. Longer duplicate runs appear as
    chains of overlapping windows.
    """
    shift = col("shift")
    shifts = sequence(lit(0), size("around") - length)
    return matches.withColumn("shift", explode(shifts)).select(
        *DOC_KEY,
        "fingerprint",
        (col("line") - col("reach") + shift).alias("start"),
        F.slice("around", shift + 1, length).alias("run"),
    )


def _remove_runs(repeats: Column, length: int) -> Column:
    """Remove the long runs and the ``length``-line short runs in ``repeats`` from ``text``."""

    def clean_text(text: bytes | None, duplicate_indices: list[int] | None) -> tuple:
        lines = (text or b"").split(b"\n")
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        if not duplicate_indices:
            return text, len(non_blank_indices), []
        bounds = [*non_blank_indices, len(lines)]
        removed_indices = {
            i
            for index in duplicate_indices
            for i in range(bounds[index], bounds[index + 1])
        }
        cleaned_text = b"\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        return (
            cleaned_text,
            len(non_blank_indices),
            [non_blank_indices[index] for index in duplicate_indices],
        )

    @arrow_udf(from_arrow_type(_CLEANED_TYPE))
    def clean_text_udf(texts: pa.Array, duplicate_indices: pa.Array) -> pa.Array:
        rows = map(
            clean_text,
            texts.cast(pa.large_binary()).to_pylist(),
            duplicate_indices.to_pylist(),
        )
        return pa.array(list(rows), _CLEANED_TYPE)

    long_run_lines = transform(
        repeats.runs, lambda run: sequence(run.start, run.start + run.n_lines - 1)
    )
    short_run_lines = transform(
        repeats.starts, lambda start: sequence(start, start + length - 1)
    )
    line_indices = array_union(
        coalesce(flatten(long_run_lines), array()), flatten(short_run_lines)
    )
    # Mark the UDF nondeterministic, or Spark would inline it into downstream filters and run it twice.
    return clean_text_udf.asNondeterministic()("text", sort_array(line_indices))
