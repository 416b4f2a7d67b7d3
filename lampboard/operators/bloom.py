"""A Bloom filter built from Spark expressions, used to prefilter a table before a shuffle join.

Spark injects a runtime Bloom filter only when the other side is small and has a selective
predicate. A key list too large to broadcast meets neither condition, yet its filter needs only two
bytes per key. All bits for a key are in one 64-bit word, so a probe costs one hash and one array
lookup.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    flatten,
    floor,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)

from lampboard.storage.scratch import materialize

# Gives a false positive rate of about 0.5%.
BITS_PER_KEY = 16
# Cap the filter at 32 MB because every task holds it. More keys only raise the false positive rate.
MAX_WORDS = 2**22

_NUM_HASHES = 4
_WORDS_PER_PAGE = 2**12


def fits_in_filter(n_keys: int) -> bool:
    """Return whether one filter can hold ``n_keys`` keys at the target false positive rate."""
    return n_keys * BITS_PER_KEY <= 64 * MAX_WORDS


def build_bloom_filter(keys: DataFrame, n_keys: int) -> DataFrame:
    """Build a Bloom filter of ``keys``, sized for about ``n_keys``, as a single storable row."""
    n_words = min(n_keys * BITS_PER_KEY // 64 + 1, MAX_WORDS)
    digest = xxhash64(*keys.columns)
    zero_words = keys.sparkSession.range(n_words).select(
        "id", lit(0).cast("long").alias("bits")
    )
    words = (
        zero_words.union(keys.select(_word_index(digest, n_words), _bit_mask(digest)))
        .groupBy("id")
        .agg(bit_or("bits").alias("bits"))
    )
    ordered_bits = sort_array(collect_list(struct("id", "bits")))["bits"]
    # Aggregate into pages first so that the final task does not process millions of rows.
    pages = (
        words.groupBy(floor(col("id") / _WORDS_PER_PAGE))
        .agg(ordered_bits)
        .toDF("id", "bits")
    )
    return pages.agg(flatten(ordered_bits).alias("words"))


def might_contain(stored_filter: DataFrame, *columns: str) -> Column:
    """Return a predicate that is false only for rows whose key is definitely not in the filter.

    ``columns`` must match the order and types of the key columns used to build the filter.
    """
    n_words = stored_filter.select(size("words")).first()[0]
    digest = xxhash64(*columns)
    word = get(stored_filter.scalar(), _word_index(digest, n_words))
    return _bit_mask(digest).bitwiseAND(bitwise_not(word)) == 0


def likely_among(keys: DataFrame) -> Column:
    """Build a filter from the materialized ``keys`` and return its ``might_contain`` predicate.

    The predicate references columns with the same names as those in ``keys``.
    """
    return might_contain(
        materialize(build_bloom_filter(keys, keys.count()), "filter"), *keys.columns
    )


def _word_index(digest: Column, n_words: int) -> Column:
    return (shiftrightunsigned(digest, 6 * _NUM_HASHES) % n_words).cast("int")


def _bit_mask(digest: Column) -> Column:
    offsets = (
        shiftright(digest, 6 * i).bitwiseAND(63).cast("int") for i in range(_NUM_HASHES)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    return reduce(lambda a, b: a.bitwiseOR(b), bits)
