"""Suggest items for unidentified listings by exact and fuzzy title matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    java_method,
    least,
    left,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    right,
    sequence,
    struct,
    substr,
    substring,
    xxhash64,
)

from lampboard.functions.levels import has_valid_item_id
from lampboard.operators.joins import semi_join, join_summary, anti_join
from lampboard.schemas import CATALOG_ORDER, ITEM_KEY
from lampboard.storage.scratch import materialize

# One segment per character for most titles. The fixed cap keeps the cost linear in title length.
_FINE_SEGMENTS = 64


def normalize_title(title: Column) -> Column:
    """Apply NFKC normalization to a title, lowercase it and remove all whitespace.

    Spark has no built-in NFKC function, so this calls the ICU library bundled with it.
    """
    normalizer_class = lit("com.ibm.icu.text.Normalizer")
    use_compatibility = lit(True)
    composed = java_method(normalizer_class, lit("compose"), title, use_compatibility)
    return regexp_replace(lower(composed), r"\p{IsWhite_Space}+", "")


def _build_blocking_keys(
    df: DataFrame, n_segments: int, length_deltas: list[int]
) -> DataFrame:
    """Split each ``key`` into equal segments and hash the text outside each segment as ``rest``.

    Boundaries are computed for the key length plus each of ``length_deltas``. ``head`` and ``tail``
    are the prefix and suffix lengths around the segment. Lengths below 2 yield no blocking keys.
    """
    key = col("key")
    length = col("length")
    segment = col("segment")
    segment_count = least(length, lit(n_segments))
    prefix_len = floor(segment * length / segment_count)
    suffix_len = length - floor((segment + 1) * length / segment_count)
    blocking_key = xxhash64(
        length, segment, left(key, prefix_len), right(key, suffix_len)
    )
    return (
        df.withColumn("change", explode(lit(length_deltas)))
        .withColumn("length", F.length(key).cast("long") + col("change"))
        .filter(length > 1)
        .withColumn("segment", explode(sequence(lit(0), segment_count - 1)))
        .select(
            key,
            blocking_key.alias("rest"),
            prefix_len.alias("head"),
            suffix_len.alias("tail"),
        )
    )


def _one_edit_in_segment(a: Column, b: Column) -> Column:
    """Check that ``a`` and ``b`` differ by exactly one edit, located within the segment.

    ``levenshtein`` takes quadratic time even with a threshold, so it runs on the segment only.
    """
    prefix_len = col("head")
    suffix_len = col("tail")
    affixes_match = (left(a, prefix_len) == left(b, prefix_len)) & (
        right(a, suffix_len) == right(b, suffix_len)
    )
    segments = (
        substr(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)
        for text in (a, b)
    )
    return affixes_match & (levenshtein(*segments, 1) == 1)


def find_pairs_one_edit_apart(queries: DataFrame, known: DataFrame) -> DataFrame:
    """Return the pairs of non-empty ``key`` values from ``queries`` and ``known`` at edit distance 1.

    A single edit changes only one segment, however the string is split. A coarse blocking pass on
    halves cheaply eliminates nearly all known keys. The rest are joined on fine segments, usually
    one character long, to avoid an all-pairs comparison among the similar titles of a series.

    Pairs of single characters are excluded: they are trivially one edit apart and need no search.
    """

    def build_join_sides(
        known_keys: DataFrame, n_segments: int
    ) -> tuple[DataFrame, DataFrame]:
        known_blocks = _build_blocking_keys(known_keys, n_segments, [0])
        return known_blocks, _build_blocking_keys(queries, n_segments, [-1, 0, 1])

    candidates = semi_join(*build_join_sides(known, 2), "rest").select("key").distinct()
    candidate_blocks, query_blocks = build_join_sides(candidates, _FINE_SEGMENTS)
    single_char_candidates = queries.filter(F.length("key") == 2).select(
        "key",
        explode(array(*(substring("key", pos, 1) for pos in (1, 2)))).alias(
            "known_key"
        ),
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode, so a broadcast is unsafe.
    return (
        query_blocks.hint("merge")
        .join(candidate_blocks.select(col("key").alias("known_key"), "rest"), "rest")
        .filter(_one_edit_in_segment(col("key"), col("known_key")))
        .select("key", "known_key")
        .union(
            semi_join(
                single_char_candidates,
                known.filter(_is_single_char()).toDF("known_key"),
                "known_key",
            )
        )
        .distinct()
    )


def _is_single_char() -> Column:
    return F.length("key") == 1


def _find_fuzzy_matches(unmatched: DataFrame, known: DataFrame) -> DataFrame:
    """Return the items one edit from each ``key``, as disjoint groups (size ``n``, first ``item``).

    For single-character keys, all items with a single-character title form one group, which is
    aggregated only once.
    """
    key_pairs = find_pairs_one_edit_apart(unmatched, known.select("key").distinct())
    matches = join_summary(known.toDF("known_key", "item"), key_pairs, "known_key")
    matches = matches.select(
        "key", "item", _is_single_char().alias("single")
    ).distinct()
    single_char_items = (
        known.filter(_is_single_char())
        .select("item", lit(True).alias("single"))
        .distinct()
    )
    single_char_group = single_char_items.agg(
        struct(F.min("item").alias("item"), count("*").alias("n"))
    ).scalar()
    grouped_matches = (
        unmatched.filter(_is_single_char())
        .withColumn("group", single_char_group)
        .select("key", "group.*")
    )
    individual_matches = anti_join(matches, single_char_items, "item", "single").select(
        "key", "item", lit(1).alias("n")
    )
    return individual_matches.union(grouped_matches.filter("n > 0"))


def match_titles(reconciled: DataFrame) -> DataFrame:
    """Match unidentified listings to items by normalized title, falling back to edit distance 1.

    Returns the edit ``distance``, the number of candidate items and the first candidate.
    """
    listings = reconciled.filter(col("title").isNotNull()).select(
        *CATALOG_ORDER,
        "title",
        normalize_title(col("title")).alias("key"),
        struct(*ITEM_KEY).alias("item"),
        has_valid_item_id(col("item_type"), col("item_id")).alias("identified"),
    )
    listings = materialize(listings, "titles").filter(col("key") != "")
    unidentified = listings.filter(~col("identified")).drop("item")
    known = listings.filter("identified").select("key", "item").distinct()

    exact_matches = semi_join(known, unidentified, "key")
    unmatched = anti_join(unidentified.select("key").distinct(), known, "key")
    fuzzy_matches = _find_fuzzy_matches(
        materialize(unmatched, "unmatched-titles"), known
    )
    suggestions = (
        exact_matches.withColumns({"n": lit(1), "distance": lit(0)})
        .unionByName(fuzzy_matches.withColumn("distance", lit(1)))
        .groupBy("key", "distance")
        .agg(F.min("item").alias("item"), F.sum("n").alias("n_candidates"))
    )
    return unidentified.join(materialize(suggestions, "suggestions"), "key").select(
        *CATALOG_ORDER, "title", "item.*", col("distance").cast("long"), "n_candidates"
    )
