"""Tests for the catalog, hash map and identity reconciliation, with hand-computed results."""

import pytest

from lampboard.operators import catalog, hash_map
from lampboard.schemas import (
    CATALOG_ORDER,
    HASH_MAP_SCHEMA,
    IDENTITY_COLUMNS,
    LANDING_SCHEMAS,
)
from lampboard.sources.manifest import scan_manifest
from tests.helpers import to_sorted_tuples


@pytest.fixture
def listings(spark):
    """Factory for a catalog of ``(item_type, item_id, item_hash)`` rows, titled ``t0`` onwards."""
    string_fields = ", ".join(f"{name} string" for name in [*IDENTITY_COLUMNS, "title"])
    schema = f"src_ord long, row_ord long, {string_fields}"
    return lambda *rows: spark.createDataFrame(
        [(n // 2, -n // 2 + n % 2 * 9, *row, f"t{n}") for n, row in enumerate(rows)],
        schema,
    ).repartition(3)


@pytest.fixture
def entries(spark):
    """Factory for a hash map of ``(item_hash, item_type, item_id)`` rows in the given order."""
    return lambda *rows: spark.createDataFrame(
        [(10 * n, *row) for n, row in enumerate(rows)], HASH_MAP_SCHEMA
    )


def collect_identities(df) -> list[tuple]:
    return [
        tuple(row)
        for row in df.orderBy(*CATALOG_ORDER).select(*IDENTITY_COLUMNS).collect()
    ]


def test_deduplicate_manifest_keeps_first_position_and_last_path(spark):
    rows = [
        (0, "A", "old", "0"),
        (1, "a", "b", "0"),
        (2, "A", "http://x", "0"),
        (3, "A", "", "0"),
    ]
    manifest = scan_manifest(
        spark.createDataFrame(rows, LANDING_SCHEMAS["table_manifest"]), "/t"
    )
    assert to_sorted_tuples(catalog.deduplicate_manifest(manifest)) == [
        ("A", 0, "http://x", True),
        ("a", 1, "/t/b", False),
    ]


def test_union_catalogs_aligns_different_schemas(spark):
    by_id = spark.createDataFrame(
        [(0, "bms", 15)], "row_ord int, item_type string, item_id long"
    )
    by_hash = spark.createDataFrame(
        [("h", 3, "x")], "item_hash string, row_ord int, memo string"
    )
    assert to_sorted_tuples(catalog.union_catalogs({"Z": by_id, "A": by_hash})) == [
        (0, 0, "Z", "bms", "15", None, None, None),
        (1, 3, "A", None, None, "h", None, None),
    ]


def test_item_list_prefers_first_listing_with_a_hash(listings):
    catalog_df = listings(
        ("bms", "1", None),
        ("bms", "1", "h1"),
        ("bms", "1", "h0"),
        ("course", "1", ""),
        ("bms", None, "nan"),
        ("bms", None, "h2"),
        ("bms", "0", "0"),
    )
    assert to_sorted_tuples(
        catalog.build_item_list(catalog_df).drop(*CATALOG_ORDER)
    ) == [
        ("bms", None, "nan", "t4", "detail"),
        ("bms", "0", "0", "t6", "api"),
        ("bms", "1", "h1", "t1", "api"),
        ("course", "1", "", "t3", "detail"),
    ]
    first_titles = catalog.get_first_listings(catalog_df).select("title")
    assert to_sorted_tuples(first_titles) == [("t0",), ("t3",), ("t4",), ("t6",)]


def test_map_from_catalog_keeps_last_item_and_ignores_incomplete_rows(listings):
    catalog_df = listings(
        ("bms", "1", "a"),
        ("course", "2", "a"),
        ("bms", "0", "a"),
        (None, "3", "b"),
        ("bms", "4", "0"),
    )
    assert to_sorted_tuples(
        hash_map.build_map_from_catalog(catalog_df, CATALOG_ORDER)
    ) == [("a", "course", "2", 0, 0)]


def test_reconciliation_overwrites_ids_then_hashes(listings, entries):
    map_df = entries(("old", "bms", "1"), ("c", "course", "1"), ("new", "bms", "1"))
    catalog_df = listings(
        ("bms", "9", "old"),
        ("bms", None, "c"),
        ("bms", "1", "stray"),
        ("course", "1", None),
        ("bms", "2", "nan"),
        (None, "1", None),
    )
    expected = [
        ("bms", "1", "new"),
        ("course", "1", "c"),
        ("bms", "1", "new"),
        ("course", "1", "c"),
        ("bms", "2", "nan"),
        (None, "1", None),
    ]
    reconciled = hash_map.reconcile_identities(catalog_df, map_df)
    assert reconciled.columns == catalog_df.columns
    assert (
        collect_identities(reconciled)
        == collect_identities(hash_map.reconcile_identities(reconciled, map_df))
        == expected
    )


def test_update_appends_resolved_hashes_and_preserves_stored_entries(
    spark, listings, entries
):
    stored = entries(("a", "bms", "1"), ("b", "bms", "2"), ("a", "bms", "3"))
    lookup_rows = [
        ("a", "bms", "99"),
        ("c", "course", "4"),
        ("0", "bms", "5"),
        ("unused", "bms", "6"),
    ]
    lookup = spark.createDataFrame(lookup_rows, LANDING_SCHEMAS["hash_lookup"])
    catalog_df = listings(
        *(("bms", "7", item_hash) for item_hash in ["a", "c", "c", "d", "0", None])
    )
    hashes = hash_map.resolve_hashes(stored, catalog_df, lookup)
    assert to_sorted_tuples(hash_map.get_lookup_results(hashes)) == [
        ("c", 2, True, "course", "4"),
        ("d", 1, False, None, None),
    ]

    updated = hash_map.get_updated_entries(hashes)
    expected = [
        ("a", "bms", "3", 0, False),
        ("b", "bms", "2", 10, False),
        ("c", "course", "4", 21, True),
    ]
    assert to_sorted_tuples(updated) == expected
    updated_twice = hash_map.get_updated_entries(
        hash_map.resolve_hashes(updated, catalog_df, lookup)
    )
    assert to_sorted_tuples(updated_twice) == [(*row[:4], False) for row in expected]


def test_merge_maps_upserts_latest_values_and_preserves_positions(spark, entries):
    stored = entries(("z", "bms", "1"), ("y", "bms", "2"), ("x", "bms", "3"))
    incoming = spark.createDataFrame(
        [
            (1, "y", "bms", "8", 0),
            (1, "z", "course", "1", 1),
            (1, "n", "bms", "4", 2),
            (2, "m", "bms", "5", 0),
            (2, "n", "bms", "6", 1),
            (2, "y", "bms", "2", 2),
        ],
        "doc_ord long, item_hash string, item_type string, item_id string, pos long",
    )
    merged = hash_map.merge_maps(stored, incoming)
    assert to_sorted_tuples(merged) == [
        ("m", "bms", "5", "inserted", 4),
        ("n", "bms", "6", "inserted", 3),
        ("x", "bms", "3", "unchanged", 2),
        ("y", "bms", "2", "unchanged", 1),
        ("z", "course", "1", "updated", 0),
    ]
    merged_twice = hash_map.merge_maps(merged, incoming)
    assert to_sorted_tuples(merged_twice.drop("action")) == to_sorted_tuples(
        merged.drop("action")
    )


def test_current_hash_of_item_is_the_last_inserted(entries):
    stored = entries(
        ("b", "bms", "9"), ("c", "bms", "1"), ("a", "bms", "1"), ("b", "bms", "1")
    )
    history = hash_map.build_hash_history(hash_map.deduplicate_entries(stored))
    assert to_sorted_tuples(history) == [("bms", "1", "a", ("b", "c"))]


def test_union_of_no_catalogs_is_empty_with_expected_schema(spark):
    merged = catalog.union_catalogs({})
    assert merged.isEmpty()
    assert (
        merged.dtypes
        == catalog.union_catalogs({"A": spark.range(1).toDF("row_ord")}).dtypes
    )
