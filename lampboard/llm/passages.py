"""Cross-document passage deduplication using super-k-mer partitioning.

The method comes from k-mer counting (Deorowicz et al., "KMC 2", 2015). A window's minimiser is the
smallest hash of its shorter word n-grams, so identical windows have the same minimiser. Consecutive
windows sharing a minimiser form a run, which is shuffled to that minimiser's bucket as one packed
string. Sorting the windows in each bucket by their words gives exact counts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    regexp_extract_all,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from lampboard.llm.frames import (
    DOC_KEY,
    Scratch,
    annotate,
    document_key,
    configure_session,
    store,
)
from lampboard.llm.words import (
    WORD_PATTERN,
    TokenizedTexts,
    changes,
    concat_ranges,
    ngram_hashes,
    split_batches,
    run_starts_and_lengths,
    to_utf8_bytes,
)
from lampboard.operators.joins import join_summary
from lampboard.operators.ordering import first_per_key

# Only periodic text produces longer runs. These are split into chunks, which then deduplicate.
_MAX_RUN_WINDOWS = 64
_RUNS_PER_SORT = 2_000

_RUNS_SCHEMA = "doc long, variant long, word int, byte int, n_bytes int, minimiser long, digest binary"
_REPEATS_SCHEMA = "digest binary, skipped long, n_windows long, earliest long"
_CLEANED_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, min_count: int = 2, max_bucket: int = 1_000
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs under a smaller ``doc_id``.

    Windows are matched against the original input and must occur at least ``min_count`` times in
    the corpus. Matching is case-sensitive and ignores whitespace differences. Returns ``docs`` with
    the cleaned ``text``, the original ``n_words``, ``n_removed`` and ``removed_spans`` (half-open
    ranges of removed words).

    Null text stays null and has zero words. Duplicates within a document, or between rows with the
    same id, are kept. Rows with a null id are deduplicated against all rows that have an id, but
    not against each other.

    To handle skew, buckets with more than ``max_bucket`` distinct runs are repartitioned by window.
    This does not affect the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    configure_session(docs.sparkSession)
    texts = docs.select(*document_key(), "text")
    with Scratch(docs.sparkSession) as scratch:
        runs = scratch.store(
            texts.mapInArrow(partial(_find_runs, window=window), _RUNS_SCHEMA), "runs"
        )
        shared_runs = scratch.store(_filter_shared_buckets(runs), "shared-runs")
        packed_runs = scratch.store(
            _extract_run_text(_deduplicate_runs(shared_runs), texts), "packed-runs"
        )
        is_small_bucket = col("bucket_size") <= max_bucket
        small_buckets = packed_runs.filter(is_small_bucket).repartition("minimiser")
        repeats = small_buckets.sortWithinPartitions("minimiser").mapInArrow(
            partial(_count_bucket_windows, window=window, min_count=min_count),
            _REPEATS_SCHEMA,
        )
        skewed_repeats = _count_by_aggregation(
            packed_runs.filter(~is_small_bucket), window, min_count
        )
        duplicates = shared_runs.join(
            repeats.unionByName(skewed_repeats), "digest"
        ).filter("doc > earliest")
        start = col("word") + col("skipped")
        span = array(start, start + col("n_windows") + window - 1)
        spans = store(
            duplicates.groupBy(*DOC_KEY).agg(collect_set(span).alias("spans")),
            "passages",
        )
    return annotate(
        docs, spans, lambda matched, _: _remove_spans(col("text"), matched["spans"])
    )


def _find_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each run's position in its document, its minimiser and a 128-bit digest of its text."""
    ngram_size = (window + 2) // 3
    for batch in split_batches(batches):
        words = TokenizedTexts(to_utf8_bytes(batch["text"]))
        row_idx, first_word = words.windows(window)
        hashes = ngram_hashes(words.hashes(), range(ngram_size)).view(np.int64)
        minimiser = _sliding_minimum(hashes, window - ngram_size + 1)[first_word]
        _, lengths = run_starts_and_lengths(changes(row_idx, minimiser))
        run_starts, n_windows = run_starts_and_lengths(
            concat_ranges(lengths) % _MAX_RUN_WINDOWS == 0
        )
        row_idx, first_word = row_idx[run_starts], first_word[run_starts]
        starts, ends = (
            words.starts[first_word],
            words.ends[first_word + n_windows + window - 2],
        )
        run_texts = (
            words.data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in DOC_KEY},
                "word": pa.array(first_word - words.firsts[row_idx], pa.int32()),
                "byte": pa.array(starts - words.origins[row_idx], pa.int32()),
                "n_bytes": pa.array(ends - starts, pa.int32()),
                "minimiser": minimiser[run_starts],
                "digest": pa.array(map(xxhash.xxh3_128_digest, run_texts), pa.binary()),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _filter_shared_buckets(runs: DataFrame) -> DataFrame:
    """Drop buckets with only one document id, so most of the text is never shuffled."""
    buckets = runs.groupBy("minimiser").agg(
        (F.min("doc") < F.max("doc")).alias("several")
    )
    return join_summary(
        runs, buckets.filter("several").select("minimiser"), "minimiser"
    )


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct run, with ``copies`` and ``bucket_size``."""
    earliest = F.min(struct(*DOC_KEY, "byte", "n_bytes")).alias("earliest")
    distinct = runs.groupBy("minimiser", "digest").agg(
        earliest, count("*").alias("copies")
    )
    sizes = distinct.groupBy("minimiser").agg(count("*").alias("bucket_size"))
    return (
        join_summary(distinct, sizes, "minimiser")
        .select("*", "earliest.*")
        .drop("earliest")
    )


def _extract_run_text(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each run's text from its document into the ``packed`` column."""

    def slice_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, row_idx = (
                to_utf8_bytes(batch["text"]),
                batch["runs"].value_parent_indices().to_pylist(),
            )
            run_batch = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
            starts = run_batch["byte"].to_pylist()
            sizes = run_batch["n_bytes"].to_pylist()
            ranges = zip(row_idx, starts, sizes, strict=True)
            packed = pa.array(
                [data[i][start : start + size] for i, start, size in ranges],
                pa.binary(),
            )
            yield run_batch.drop_columns(["byte", "n_bytes"]).append_column(
                "packed", packed
            )

    run = struct(
        "minimiser", "bucket_size", "digest", "doc", "copies", "byte", "n_bytes"
    )
    runs_by_doc = runs.groupBy(*DOC_KEY).agg(collect_list(run).alias("runs"))
    source_docs = first_per_key(texts.join(runs_by_doc, DOC_KEY), DOC_KEY, DOC_KEY)
    schema = "minimiser long, bucket_size long, digest binary, doc long, copies long, packed binary"
    return source_docs.mapInArrow(slice_runs, schema)


def _count_bucket_windows(
    batches: Iterator[pa.RecordBatch], window: int, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Count windows a few complete buckets at a time. Input must be sorted by minimiser."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), _RUNS_PER_SORT):
            runs = pa.concat_batches([*pending, batch.slice(start, _RUNS_PER_SORT)])
            minimisers = runs["minimiser"].to_numpy()
            last_bucket_start = np.searchsorted(minimisers, minimisers[-1])
            pending = [runs[last_bucket_start:]]
            if last_bucket_start:
                yield _count_by_sorting(runs[:last_bucket_start], window, min_count)
    yield from (_count_by_sorting(runs, window, min_count) for runs in pending)


def _count_by_sorting(
    runs: pa.RecordBatch, window: int, min_count: int
) -> pa.RecordBatch:
    """Return ranges of repeated windows in ``runs``, with the ``earliest`` id containing each."""
    words = TokenizedTexts(to_utf8_bytes(runs["packed"]))
    word_ids = (
        pa.array(words.data.split(), pa.large_binary())
        .dictionary_encode()
        .indices.to_numpy()
    )
    run_idx, first_word = words.windows(window)
    window_matrix = np.lib.stride_tricks.sliding_window_view(word_ids, window)[
        first_word
    ]
    windows = window_matrix.view(f"V{window * word_ids.itemsize}").ravel()
    order = np.argsort(windows)
    group_starts, group_sizes = run_starts_and_lengths(changes(windows[order]))

    def aggregate_by_window(reducer: np.ufunc, column: str) -> np.ndarray:
        per_group = reducer.reduceat(
            runs[column].to_numpy()[run_idx[order]], group_starts
        )
        per_window = np.empty(len(order), np.int64)
        per_window[order] = np.repeat(per_group, group_sizes)
        return per_window

    earliest = aggregate_by_window(np.minimum, "doc")
    is_repeated = aggregate_by_window(np.add, "copies") >= min_count
    range_starts, n_windows = run_starts_and_lengths(
        changes(run_idx, earliest, is_repeated)
    )
    columns = {
        "digest": runs["digest"].take(run_idx[range_starts]),
        "skipped": first_word[range_starts] - words.firsts[run_idx[range_starts]],
        "n_windows": n_windows,
        "earliest": earliest[range_starts],
    }
    return pa.record_batch(columns).filter(is_repeated[range_starts])


def _count_by_aggregation(runs: DataFrame, window: int, min_count: int) -> DataFrame:
    """Find the same repeats as ``_count_by_sorting`` with a groupBy, for buckets of any size."""
    words = regexp_extract_all(col("packed").cast("string"), lit(WORD_PATTERN), 0)
    offsets = sequence(lit(0), F.size("words") - window)
    windows = (
        runs.withColumn("words", words)
        .withColumn("skipped", explode(offsets))
        .withColumn(
            "window", array_join(F.slice("words", col("skipped") + 1, window), " ")
        )
    )
    counts = windows.groupBy("window").agg(
        F.min("doc").alias("earliest"), F.sum("copies").alias("n")
    )
    repeated = join_summary(windows, counts.filter(col("n") >= min_count), "window")
    return repeated.select("digest", "skipped", lit(1).alias("n_windows"), "earliest")


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans``, and their trailing whitespace, from ``text``."""

    def clean_text(data: bytes | None, word_spans: list[list[int]] | None) -> tuple:
        if not word_spans:
            return data, len((data or b"").split()), 0, []
        merged = []
        for start, stop in sorted(word_spans):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
            else:
                merged.append((start, stop))
        offsets = np.append(TokenizedTexts([data]).starts, len(data))
        retained_ranges = np.reshape(
            [0, *offsets[np.ravel(merged)], len(data)], (-1, 2)
        )
        cleaned = b"".join(data[start:stop] for start, stop in retained_ranges)
        return (
            cleaned,
            len(offsets) - 1,
            sum(stop - start for start, stop in merged),
            merged,
        )

    @arrow_udf(from_arrow_type(_CLEANED_TYPE))
    def clean_text_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = map(
            clean_text,
            texts.cast(pa.large_binary()).to_pylist(),
            span_lists.to_pylist(),
        )
        return pa.array(list(rows), _CLEANED_TYPE)

    return clean_text_udf(text, spans)
