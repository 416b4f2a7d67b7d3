"""Tests for reading local difficulty tables and manifests. The malformed records are synthetic."""

import csv
import re
from pathlib import Path
from random import Random

import pytest

from lampboard.errors import SchemaError
from lampboard.schemas import CATALOG_COLUMNS, LANDING_SCHEMAS
from lampboard.sources.csv_files import read_records, split_records
from lampboard.sources.local_tables import parse_local_lines
from lampboard.sources.manifest import read_manifest
from lampboard.sources.parsing import filter_readable, filter_unreadable
from tests.helpers import to_sorted_tuples

HEADER = ",".join(CATALOG_COLUMNS)


def test_fields_are_mapped_by_header_name(spark):
    cases = {
        (HEADER, "bms,1,h,★1, t "): ("bms", "1", "h", "★1", " t "),
        (HEADER, '"course","","NA",0,"a,""b""\r\nc\\"'): (
            ("course", None, "NA", "0", 'a,"b"\r\nc\\')
        ),
        (HEADER, "song,2"): (None, "2", None, None, None),
        (HEADER, ",,,,"): (None,) * 5,
        (HEADER, 'bms,1,,,"' + '""x' * 40_000 + '"'): (
            "bms",
            "1",
            None,
            None,
            '"x' * 40_000,
        ),
        ('\N{BOM}"title",memo,item_id,title', "t,m,3,u"): (None, "3", None, None, "t"),
        ("Title, level,,level", "a,b,c,d"): (None, None, None, "d", None),
        (HEADER, "bms,1,h,1,t,"): None,
        (HEADER, 'bms,1,h,1,"open'): None,
        (HEADER, 'bms,1,h,1,12" mix'): None,
        (HEADER, 'bms,1,h,1,"a"b'): None,
        (HEADER, "bms,1,h,1,t\n"): None,
        (HEADER, ""): None,
        ('"title', "t"): None,
        ("\N{BOM}", "t"): None,
    }
    lines = [("p", n, header, line) for n, (header, line) in enumerate(cases)]
    parsed = parse_local_lines(
        spark.createDataFrame(lines, LANDING_SCHEMAS["local_lines"])
    )
    expected = list(cases.values())
    assert to_sorted_tuples(filter_readable(parsed)) == [
        ("p", n, *row) for n, row in enumerate(expected) if row
    ]
    assert to_sorted_tuples(filter_unreadable(parsed, "row_ord")) == [
        (n, line) for _, n, _, line in lines if expected[n] is None
    ]


def test_supports_custom_header_names(spark):
    lines = spark.createDataFrame(
        [("p", 0, "type,number", "course,4")], LANDING_SCHEMAS["local_lines"]
    )
    row = parse_local_lines(lines, {"item_type": "type", "item_id": "number"}).first()
    assert (row.item_type, row.item_id) == ("course", "4")


def test_preserves_order_when_records_span_block_boundaries(
    spark, block_bytes, many_partitions, tmp_path
):
    block_bytes(90)
    rng = Random(5)
    titles = [
        "plain",
        "霧の塔",
        'say "hi"',
        "a,b",
        "two\nlines",
        "a\r\n\r\nb",
        "long\n" * 50,
    ]
    layouts = {
        "雫 [1] 50%.csv": (["title", "item_id"], "\r\n", "utf-8-sig"),
        "b.csv": (["item_id", "title"], "\n", "utf-8"),
    }
    expected = []
    for name, (columns, line_end, encoding) in sorted(layouts.items()):
        rows = [{"item_id": str(n), "title": rng.choice(titles)} for n in range(30)]
        with open(tmp_path / name, "w", newline="", encoding=encoding) as file:
            writer = csv.DictWriter(file, columns, lineterminator=line_end)
            writer.writeheader()
            file.write(line_end)
            writer.writerows(rows)
        expected += [
            (str(tmp_path / name), row["item_id"], row["title"]) for row in rows
        ]

    parsed = parse_local_lines(
        read_records(spark, [str(tmp_path / name) for name in layouts])
    )
    actual = (
        parsed.orderBy("path", "row_ord").select("path", "item_id", "title").collect()
    )
    assert list(map(tuple, actual)) == expected


def test_stray_quote_invalidates_only_its_own_record(spark, tmp_path):
    path = tmp_path / "table.csv"
    records = ['1,12" mix', '2,"two\nlines"', '3,7"', "4,plain", '5,"\n"', "6,last"]
    path.write_text("\n".join(["item_id,title", *records]))
    parsed = parse_local_lines(read_records(spark, [str(path)]))
    titles = to_sorted_tuples(filter_readable(parsed).select("item_id", "title"))
    assert titles == [("2", "two\nlines"), ("4", "plain"), ("5", "\n"), ("6", "last")]
    assert to_sorted_tuples(filter_unreadable(parsed, "row_ord")) == [
        (1, '1,12" mix'),
        (4, '3,7"'),
    ]


@pytest.mark.parametrize("ending", [[], ['5001,"a, b"', '5002,"two\nlines"']])
def test_unclosed_quote_invalidates_only_its_own_line(
    spark, block_bytes, tmp_path, ending
):
    block_bytes(4_000)
    path = tmp_path / "table.csv"
    valid_records = [*(f"{n},plain" for n in range(1, 5_001)), *ending]
    path.write_text("\n".join(["item_id,title", '0,"never closed', *valid_records]))
    parsed = parse_local_lines(read_records(spark, [str(path)]))
    assert to_sorted_tuples(filter_unreadable(parsed, "row_ord")) == [
        (1, '0,"never closed')
    ]
    actual = to_sorted_tuples(filter_readable(parsed).select("item_id", "title"))
    assert actual == sorted(map(tuple, csv.reader(valid_records)))


def reference_split_records(lines: list[str], max_lines: int) -> list[tuple[int, str]]:
    """Split lines sequentially into the shortest valid records, falling back to a single line."""
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
    records, start = [], 0
    while start < len(lines):
        candidates = ["\n".join(lines[start : start + n + 1]) for n in range(max_lines)]
        record = next(
            (
                c
                for c in candidates
                if re.fullmatch(rf"{field_pattern}(,{field_pattern})*\r?", c)
            ),
            candidates[0],
        )
        records.append((start, record.removesuffix("\r")))
        start += record.count("\n") + 1
    return [record for record in records if record[1]]


@pytest.mark.parametrize(
    ("n_bytes", "max_lines", "broadcast_up_to"),
    [(64, 40, "10m"), (100_000, 3, "10m"), (500, 40, "-1")],
)
def test_split_records_matches_sequential_reader_on_malformed_quoting(
    spark, spark_settings, block_bytes, tmp_path, n_bytes, max_lines, broadcast_up_to
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    block_bytes(n_bytes)
    rng = Random(11)
    tokens = ['"', '"', '""', ",", ',"', '",', "a", "b", "\r"]
    contents = {
        "mess.csv": [
            "".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(1_200)
        ],
        "lone quotes.csv": ['"'] * 151,
        "far apart.csv": [
            '1,"',
            *["plain text"] * 30,
            '",',
            '2,"',
            *["plain text"] * 50,
            '"',
        ],
    }
    expected = []
    for name, lines in contents.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
        expected += [
            (name[:3], *record) for record in reference_split_records(lines, max_lines)
        ]
    actual = split_records(
        spark, [str(tmp_path / name) for name in contents], max_lines
    )
    assert [
        (Path(file).name[:3], *rest) for file, *rest in to_sorted_tuples(actual)
    ] == sorted(expected)


def test_read_manifest_preserves_order_and_resolves_relative_paths(spark, tmp_path):
    path = tmp_path / "list.csv"
    path.write_text(
        'is_dan,path,name\n0,https://a.example/t,Z\nTrue,./g.csv,"A, B"\n,,NA\n'
    )
    assert to_sorted_tuples(read_manifest(spark, path)) == [
        (1, "Z", "https://a.example/t", True, False),
        (2, "A, B", f"{tmp_path}/g.csv", False, True),
        (3, "NA", None, False, False),
    ]


def test_read_manifest_accepts_missing_grade_flag_and_custom_base(spark, tmp_path):
    path = tmp_path / "list.csv"
    path.write_text("name,path\nA,../a.csv")
    manifest = read_manifest(spark, path, base="/srv/x")
    assert to_sorted_tuples(manifest) == [(1, "A", "/srv/a.csv", False, False)]


@pytest.mark.parametrize(
    "text, complaint",
    [("name,url\nA,x\n", "needs a header"), ("name,path\nA,x\nB,y,z\n", "line 3")],
)
def test_malformed_manifest_raises_schema_error(spark, tmp_path, text, complaint):
    path = tmp_path / "list.csv"
    path.write_text(text)
    with pytest.raises(SchemaError, match=complaint):
        read_manifest(spark, path)
