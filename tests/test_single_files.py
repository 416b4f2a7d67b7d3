"""Tests for parallel reads and writes of large single files. All corrupt inputs are synthetic."""

import csv
import json
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from lampboard.cli import main
from lampboard.errors import MapFormatError
from lampboard.plans import package
from lampboard.plans.settings import RunSettings
from lampboard.plans.stored_map import StoredMap
from lampboard.schemas import HASH_MAP_SCHEMA
from lampboard.sinks.hash_lists import read_hash_file
from lampboard.sinks.map_json import read_map_json, write_map_file
from lampboard.sinks.single_file import write_single_file
from lampboard.sources.blocks import read_segments
from lampboard.sources.directory import (
    read_directory,
    scan_directory,
    find_unreadable_pages,
)
from lampboard.sources.json_files import OBJECT, split_json
from lampboard.storage import files
from lampboard.storage.work_folder import WorkFolder
from tests.helpers import (
    to_multiset,
    write_landing,
    run_reference_sql,
    to_sorted_tuples,
)

JSON_FRAGMENTS = [",", '"', "\\", "\\\\", "[", "]", "{", "}", ":", '"],"', "霧", "\n"]


def make_special_char_map(n_entries: int) -> dict[str, list[str]]:
    """Build a map whose hashes and IDs contain JSON delimiters and escape characters."""
    rng = Random(2)
    texts = (
        "".join(rng.choices(JSON_FRAGMENTS, k=rng.randrange(6)))
        for _ in range(2 * n_entries)
    )
    return {f"{n}{next(texts)}": ["bms", next(texts)] for n in range(n_entries)}


def count_nonempty_partitions(df) -> int:
    return len(to_multiset(df.select(spark_partition_id())))


@pytest.mark.parametrize(
    ("n_bytes", "n_entries", "options"),
    [
        (7, 30, {"separators": (",", ":")}),
        (9_000, 4_500, {"indent": 1, "ensure_ascii": False}),
    ],
)
def test_reads_single_json_object_in_parallel(
    spark, block_bytes, tmp_path, n_bytes, n_entries, options
):
    entries = make_special_char_map(n_entries)
    path = tmp_path / "map [1].json"
    path.write_text(json.dumps(entries, **options), encoding="utf-8-sig")
    expected = [(n, key, *item) for n, (key, item) in enumerate(entries.items())]
    assert to_sorted_tuples(read_map_json(spark, str(path))) == expected
    block_bytes(n_bytes)
    assert (
        read_segments(spark, [str(path)], ",").select("block").distinct().count() > 15
    )
    assert to_sorted_tuples(read_map_json(spark, str(path))) == expected


def test_json_splits_all_parse_if_and_only_if_file_is_valid(spark, tmp_path):
    valid = [
        '{"a":1,"b":{"c":[2,3],"d":"],"},"a":[],"e,":"\\\\"}',
        " { } ",
        '{"a":"\\",","b":0}',
    ]
    invalid = [
        "",
        ",",
        "{,}",
        '{"a":1,}',
        '{,"a":1}',
        '{"a":1,,"b":2}',
        '{"a":1},',
        '{"a":1,"b":2',
    ]
    invalid += [
        '{"a":1},{"b":2}',
        '{"a":[1,"b":2}',
        '{"a":"1,"b":2}',
        '{"a":"\\,"}',
        "[1,2]",
    ]
    invalid += ['{"a":1,', "\N{BOM}", '\N{BOM}{"a":1},']

    def parse_members(index: int, text: str) -> list | None:
        (tmp_path / f"{index}.json").write_text(text, encoding="utf-8")
        parts = to_sorted_tuples(
            split_json(spark, str(tmp_path / f"{index}.json"), OBJECT, 1)
        )
        try:
            objects = [
                (n, json.loads(content, object_pairs_hook=tuple))
                for n, content in parts
            ]
        except json.JSONDecodeError:
            return None
        return [(n, member) for n, parsed in objects for member in parsed]

    with ThreadPoolExecutor(6) as pool:
        actual = list(pool.map(parse_members, range(99), valid + invalid))
    expected = [
        list(enumerate(json.loads(text, object_pairs_hook=tuple))) for text in valid
    ]
    assert actual == expected + [None] * len(invalid)


def test_unclosed_bracket_does_not_create_oversized_split(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lampboard.sources.json_files.MAX_PART_BYTES", 1_000)
    path = tmp_path / "map.json"
    path.write_text(
        '{"a":["bms",' + json.dumps({n: ["bms", "1"] for n in range(500)})[1:]
    )
    assert to_sorted_tuples(split_json(spark, str(path), OBJECT, 10)) == [
        (0, '{"a":["bms"…')
    ]
    with pytest.raises(MapFormatError, match="is not a JSON object"):
        read_map_json(spark, str(path))


@pytest.mark.parametrize("n_entries", [0, 1, 300])
def test_writes_map_as_single_object_preserving_order(
    spark, many_partitions, tmp_path, n_entries
):
    rows = [
        (n // 3, key, *item)
        for n, (key, item) in enumerate(make_special_char_map(n_entries).items())
    ]
    write_map_file(
        spark.createDataFrame(rows[::-1], HASH_MAP_SCHEMA), str(tmp_path / "map.json")
    )
    written = json.loads((tmp_path / "map.json").read_bytes(), object_pairs_hook=list)
    assert written == [(key, item) for _, key, *item in sorted(rows)]
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["map.json"]


def test_uses_native_concat_when_file_system_supports_it(spark, tmp_path, monkeypatch):
    def locate_raw(spark, path, locate=files._locate):
        fs, location = locate(spark, path)
        assert fs.getRaw().hasPathCapability(location, "fs.capability.paths.concat")
        return fs.getRaw(), location

    monkeypatch.setattr(files, "_locate", locate_raw)
    lines = spark.range(0, 30, 1, 12).selectExpr("string(id)")
    path = tmp_path / "numbers"
    write_single_file(lines, str(path), head="from\n")
    assert path.read_text().split() == ["from", *map(str, range(30))]
    with pytest.raises(FileExistsError):
        write_single_file(lines, str(path))


def make_manifest_entry(name: str, records: list[str]) -> tuple:
    return (
        name,
        len(records),
        sum(zlib.crc32(record.encode()) for record in records) % 2**32,
    )


def to_csv_record(values) -> str:
    fields = ("" if value is None else str(value) for value in values)
    special_chars = set(',"\r\n')
    return ",".join(
        '"' + f.replace('"', '""') + '"' if special_chars & set(f) else f
        for f in fields
    )


def test_exports_map_as_single_file(spark, tmp_path):
    write_landing(tmp_path, hash_map=[(5, "b", "bms", "1"), (7, "a", "bms", "2")])
    paths = [f"{tmp_path}/hash_map.parquet", f"{tmp_path}/json"]
    assert main(["export-map", *paths, "--single-file"]) == 0
    written = json.loads(Path(StoredMap(spark, paths[1]).location()).read_text())
    assert list(written.items()) == [("b", ["bms", "1"]), ("a", ["bms", "2"])]


def test_map_import_is_atomic_and_preserves_single_file_format(
    spark, block_bytes, tmp_path
):
    block_bytes(10_000)
    source_json = json.dumps({f"h{n}": ["bms", n] for n in range(2_500)})[:-1]
    source_json += ', "short": ["bms"], "h0": ["course", "7"]}'
    (tmp_path / "map.json").write_text('{"h1": ["bms", "0"]}')
    paths = [str(tmp_path / name) for name in ("theirs.json", "map.json", "work")]
    merged = [("h1", ["bms", "1"]), ("h0", ["course", "7"])]
    merged += [(f"h{n}", ["bms", str(n)]) for n in range(2, 2_500)]
    unchanged = [("h1", ["bms", "0"])]
    for text, entries, pos in (
        (source_json[:-1], unchanged, None),
        (source_json, merged, 2_500),
    ):
        Path(paths[0]).write_text(text)
        assert main(["import-map", *paths]) == 0
        stored_json = Path(StoredMap.at(spark, paths[1]).location()).read_text()
        assert list(json.loads(stored_json).items()) == entries
        quarantine = WorkFolder(spark, paths[2]).table("quarantined_entries").read()
        assert to_sorted_tuples(quarantine.select("pos")) == [(pos,)]


def test_large_directory_preserves_positions_and_is_rejected_if_malformed(
    spark, block_bytes, tmp_path
):
    block_bytes(20_000)
    path = tmp_path / "directory.json"
    path.write_text(
        json.dumps([{"url": f"u,{n}", "tags": [[1, 2], "]"]} for n in range(4_100)])
    )
    actual = scan_directory(read_directory(spark, path)).select("page_no", "pos", "url")
    assert to_sorted_tuples(actual) == [(1, n, f"u,{n}") for n in range(4_100)]
    path.write_text(path.read_text().replace('"u,3000"', "u"))
    page = read_directory(spark, path)
    assert (scan_directory(page).count(), find_unreadable_pages(page).count()) == (0, 1)


def test_exports_new_hashes_as_single_json_array(
    spark, block_bytes, tiny_dir, tmp_path
):
    settings = RunSettings.ad_hoc(spark, tiny_dir)
    (tmp_path / "parameters.json").write_text(json.dumps(vars(settings)))
    assert (
        main(
            ["new-hashes", str(tmp_path / "parameters.json"), str(tmp_path / "orders")]
        )
        == 0
    )
    expected = sorted(
        run_reference_sql("new_hashes", tiny_dir)["item_hash"].to_pylist()
    )
    path = tmp_path / "orders" / "000001.json"
    assert json.loads(path.read_text()) == expected
    block_bytes(100)
    assert [
        item_hash for (item_hash,) in to_sorted_tuples(read_hash_file(spark, str(path)))
    ] == expected
