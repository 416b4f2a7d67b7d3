"""Tests for the Maglev lookup table's balance and stability, and for writing sharded output."""

from collections import Counter

import pytest
import xxhash

from lampboard.llm import queries
from lampboard.llm.sharding import assign_shards, build_maglev_table, write_shards
from tests.helpers import to_multiset, get_final_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_records,
    with_conflicting_columns,
)


def reference_slot_table(shards: list[int], n_slots: int) -> list[int]:
    """Build a Maglev table from each shard's full preference list, removing slots as they are assigned."""
    preferences, table = {}, [None] * n_slots
    for shard in sorted(shards):
        shard_hash = xxhash.xxh3_128_intdigest(str(shard).encode())
        offset, skip = shard_hash // (n_slots - 1), shard_hash % (n_slots - 1) + 1
        preferences[shard] = [(offset + n * skip) % n_slots for n in range(n_slots)]
        assert sorted(preferences[shard]) == list(range(n_slots))
    for i in range(n_slots):
        shard = sorted(shards)[i % len(shards)]
        table[slot := preferences[shard][0]] = shard
        for preference_list in preferences.values():
            preference_list.remove(slot)
    return table


def test_table_is_balanced_and_independent_of_shard_order():
    table = build_maglev_table(range(64), 65_537)
    assert set(Counter(table).values()) == {1_024, 1_025}
    assert build_maglev_table(range(63, -1, -1), 65_537) == table


def test_removing_a_shard_reassigns_few_slots_of_other_shards():
    before = build_maglev_table(range(64), 65_537)
    after = build_maglev_table([shard for shard in range(64) if shard != 17], 65_537)
    n_reassigned = sum(
        old not in (new, 17) for old, new in zip(before, after, strict=True)
    )
    assert n_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "n_slots"),
    [([], 7), ([1, 1], 7), (range(8), 7), ([1], 9), ([1], 2**31 - 1)],
)
def test_rejects_invalid_table_parameters(shards, n_slots):
    with pytest.raises(ValueError):
        build_maglev_table(shards, n_slots)


def test_assigns_shards_by_lookup_without_shuffle(spark):
    sharded_df = assign_shards(
        spark.range(2_000).selectExpr("id doc_id", "'' text"), [3, 5, 8], 101
    )
    table = reference_slot_table([3, 5, 8], 101)
    for row in collect_records(sharded_df):
        digest = xxhash.xxh64_digest(row["doc_id"].to_bytes(8, "little"), seed=42)
        assert row["shard"] == table[int.from_bytes(digest, signed=True) % 101]
    assert "hashpartitioning" not in get_final_plan(sharded_df)


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "another"),
        *((None, f"{n}") for n in range(99)),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "Shard")
    written = collect_records(write_shards(docs, str(tmp_path / "shards"), range(4)))
    assert Counter((row["doc_id"], row["text"]) for row in written) == Counter(rows)
    assert len({row["shard"] for row in written if row["doc_id"] == 3}) == 1
    assert len({row["shard"] for row in written if row["doc_id"] is None}) == 4
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 4
    assert write_shards(
        make_documents(spark, []), str(tmp_path / "none"), range(4)
    ).isEmpty()


def test_query_returns_all_documents(spark, tiny_dir):
    sharded_df = queries.sharded_documents(spark, tiny_dir)
    assert to_multiset(sharded_df.drop("shard")) == to_multiset(
        queries.read_table(spark, tiny_dir, "documents")
    )
