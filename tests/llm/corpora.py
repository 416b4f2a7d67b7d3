"""Small synthetic corpora and helpers for computing brute-force reference results."""

import random
from collections.abc import Callable, Iterable
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE two",
    "  leading and trailing \n",
    "no break spaces\x85stay\x1cinside",
    "nul\x00byte 日本語のテキスト、句読点。 👩‍👩‍👧 é İß",
    "x" * 70_000,
]

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "Variant",
    "found",
    "fields",
    "cleaned",
    "stays",
    "slot",
    "row",
    "a.b",
    "c`d",
]


def random_words(seed: object, n_words: int, vocabulary: int = 50_000) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and any extra string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_columns], pa.string())}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each with its own name as its value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns])
    )


def collect_records(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, asserting that any conflicting columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS if name in row
    )
    return rows


def brute_force_components(
    n: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return the connected component of each of ``n`` nodes by testing every pair."""
    components = [{node} for node in range(n)]
    for a, b in combinations(range(n), 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def min_id(ids: Iterable[int | None]) -> int | None:
    """Return the smallest non-null ID, or None if there is none."""
    return min((n for n in ids if n is not None), default=None)
