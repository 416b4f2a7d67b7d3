"""Round-trip tests for the interchange formats, using the library's readers and Python's parsers."""

import csv
import json
from itertools import product

import pytest

from lampboard.errors import MapFormatError
from lampboard.schemas import HASH_MAP_SCHEMA
from lampboard.sinks.hash_lists import read_hash_lists, write_hash_lists
from lampboard.sinks.map_json import read_map_json, write_map_json
from tests.helpers import to_multiset, to_sorted_tuples

TEXT_FRAGMENTS = [
    "",
    " ",
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    "\t",
    "#",
    "\0",
    "NA",
    "😀",
    "\N{BOM}",
]
EDGE_CASE_TEXTS = sorted(
    {"".join(parts) for parts in product(TEXT_FRAGMENTS, repeat=3)}
)


def test_splits_map_into_json_objects_preserving_order(
    spark, many_partitions, tmp_path
):
    hashes = EDGE_CASE_TEXTS[::-40]
    entries = [(7 * n, item_hash, "bms", f"0{n}") for n, item_hash in enumerate(hashes)]
    folder = tmp_path / "map"
    write_map_json(
        spark.createDataFrame(entries, HASH_MAP_SCHEMA),
        str(folder),
        entries_per_object=10,
    )

    written = []
    for offset in range(0, len(entries), 10):
        (path,) = folder.glob(f"first_entry={offset}/part-*")
        written += json.loads(path.read_text(encoding="utf-8")).items()
    assert written == [(item_hash, item) for _, item_hash, *item in entries]
    assert to_sorted_tuples(read_map_json(spark, str(folder))) == [
        (n, *e[1:]) for n, e in enumerate(entries)
    ]


def test_writes_empty_map_as_empty_object(spark, tmp_path):
    write_map_json(spark.createDataFrame([], HASH_MAP_SCHEMA), str(tmp_path / "map"))
    assert [json.loads(path.read_text()) for path in tmp_path.glob("map/*/part-*")] == [
        {}
    ]
    assert read_map_json(spark, str(tmp_path / "map")).isEmpty()


@pytest.mark.parametrize("text", ['{"a": ["bms", "1"], "b', '{"a": ["bms"]}', "[]"])
def test_rejects_malformed_map_file(spark, tmp_path, text):
    # The malformed maps are synthetic test data.
    (tmp_path / "map.json").write_text(text)
    with pytest.raises(MapFormatError):
        read_map_json(spark, str(tmp_path / "map.json"))


def test_writes_hash_lists_as_json_arrays(spark, tmp_path):
    hashes = EDGE_CASE_TEXTS[::20]
    df = spark.createDataFrame(
        [(item_hash,) for item_hash in hashes], "item_hash string"
    )
    write_hash_lists(df, str(tmp_path / "lists"), per_array=25)
    paths = tmp_path.glob("lists/part-*")
    lines = [line for path in paths for line in path.read_bytes().splitlines()]
    assert len(lines) > 1
    assert (
        sorted(item_hash for line in lines for item_hash in json.loads(line)) == hashes
    )
    assert to_multiset(read_hash_lists(spark, str(tmp_path / "lists"))) == to_multiset(
        df
    )


def test_writes_empty_hash_list_as_empty_array(spark, tmp_path):
    write_hash_lists(
        spark.createDataFrame([], "item_hash string"), str(tmp_path / "lists")
    )
    assert [path.read_text() for path in tmp_path.glob("lists/part-*")] == ["[]\n"]
    assert read_hash_lists(spark, str(tmp_path / "lists")).isEmpty()
