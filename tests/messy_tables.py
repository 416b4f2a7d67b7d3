"""Generate small landing tables dominated by edge cases and malformed values.

All names, URLs and malformed records are synthetic. The value pools are deliberately small so
that ties, duplicates and conflicts are frequent.
"""

import csv
import io
import json
from hashlib import md5
from random import Random

from tests.helpers import at

CHART_HASHES = [md5(bytes([n])).hexdigest() for n in range(24)]
COURSE_HASHES = [
    "0" * 32 + "".join(CHART_HASHES[n : n + 3]) + CHART_HASHES[n] for n in range(3)
]
MALFORMED_HASHES = [
    "0",
    "nan",
    CHART_HASHES[0].upper(),
    f" {CHART_HASHES[1]}",
    CHART_HASHES[2][:20],
]
IDS = [*map(str, range(1, 26)), "007", "0", "x9", "nan", "9" * 25]
NAMES = [
    "Aki",
    "aki",
    " Aki",
    "",
    " ",
    None,
    "NA",
    "null",
    'a"b',
    "a,b",
    "a\\",
    "x\r\ny",
    "😀",
    "ｱ",
]
LEVELS = [
    "1",
    "2",
    "05",
    "+7",
    "-1",
    "10",
    "0",
    "◆12+",
    "???",
    " 3",
    "1" * 19,
    "",
    None,
]
TITLE_VARIANTS = ["Night Sky", "night sky", "Ｎight  Sky", "Night Skyy"]
TITLES = [*TITLE_VARIANTS, '"Quoted", too', "a\nb", "NA", "", None]
URLS = [f"http://tables.example/{n}" for n in range(4)] + ["HTTPS://other.example/t"]
HEADERS = {
    "/data/tables/plain.csv": ["item_type", "item_id", "item_hash", "level", "title"],
    "/data/grades.csv": ["title", "level", "memo", "item_id", "item_type"],
    "/srv/unlisted.csv": ["item_id", "level"],
}
MANIFEST = [
    (0, "Alpha", "gone.csv", "0"),
    (2, "Grades", "../grades.csv", "1"),
    (3, "Alpha", URLS[0], None),
    (4, "alpha", URLS[0], ""),
    (5, "Ladder", URLS[4], "TRUE"),
    (6, "Ladder", None, "0"),
    (7, 'Plain, "mine"', ".//x/../plain.csv", "0"),
    (8, "", URLS[1], "1"),
    (9, None, URLS[1], "1"),
    (10, "Damaged", URLS[2], "yes"),
    (11, "Dead", "http://closed.example/", "1"),
    (12, "Grades", "/data/grades.csv", "1"),
]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Return generated rows for every landing table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice
    hashes = CHART_HASHES + COURSE_HASHES

    def make_item_key() -> tuple[str, str]:
        return choice(["bms", "bms", "course"]), choice(IDS)

    def make_payload() -> str:
        fields = {
            "bmsid": choice([*IDS, 3, 0, "", None, 1.5, True]),
            "md5": choice([*hashes, *MALFORMED_HASHES, "", None, None, []]),
            "org_md5": choice([*CHART_HASHES[:12], None, CHART_HASHES[3].upper()]),
            "level": choice([*LEVELS, 4]),
            "title": choice(TITLES),
        }
        sampled_fields = {
            key: value for key, value in fields.items() if rng.random() < 0.8
        }
        return json.dumps(sampled_fields, ensure_ascii=choice([True, False]))

    def make_csv_line(header: list[str]) -> str:
        fields = {
            "item_type": choice(["bms", "bms", "course", "course", "BMS", ""]),
            "item_id": choice([*IDS, ""]),
            "item_hash": choice([*hashes, *MALFORMED_HASHES, *[""] * 20]),
            "level": choice(LEVELS),
            "title": choice(TITLES),
        }
        buffer = io.StringIO()
        writer = csv.writer(buffer, quoting=choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        writer.writerow(fields.get(name) for name in header)
        return buffer.getvalue().removesuffix("\r\n") + choice(
            [*[""] * 12, ",extra", '"']
        )

    def make_result(clears: list) -> tuple:
        player_id = choice([*range(1, 41), -5, None, None])
        pg = choice([*range(3, 9), 40, 65535, -1, None])
        gr = choice([0, 0, 1, 1, 2, 2, None])
        return (
            player_id,
            choice(NAMES),
            choice(clears),
            pg,
            gr,
            choice([0, 3, -1, None]),
        )

    def make_fetch_rows(board: tuple, clears: list, sizes: list) -> list[tuple]:
        fetch_times = [
            at(minutes=15 * rng.randrange(90)) for _ in range(choice([1, 2, 3]))
        ]
        n_rows = choice([1, 4, 25, 60])
        return [
            (*board, *make_result(clears), choice(sizes), time)
            for time in fetch_times
            for _ in range(n_rows)
        ]

    def add_duplicates_and_shuffle(rows: list) -> list:
        rows = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(rows, len(rows))

    def make_incoming_rows(
        boards: list[tuple], clears: list, sizes: list
    ) -> list[tuple]:
        return [
            (*row, choice([0, 1, 2]))
            for key in boards
            for row in make_fetch_rows(key, clears, sizes)
        ]

    def make_map_document() -> str:
        values = [
            list(make_item_key()),
            list(make_item_key()),
            ["bms", 12],
            ["bms"],
            None,
            [1, "2"],
            ["bms", 1.0],
        ]
        entries = (
            f'"{choice(hashes)}": {json.dumps(choice(values))}' for _ in range(12)
        )
        return "{" + ", ".join(entries) + "}"

    clear_codes = [0, 1, 2, 3, 4, 5, 6, None]
    clear_labels = [
        *"NOPLAY FAILED EASY NORMAL HARD FULLCOMBO PERFECT hard".split(),
        "",
        None,
    ]
    edge_case_documents = [(7, "{}"), (8, '{"a": ["b'), (9, "1")]
    remote_rows = [(url, 3 * n, make_payload()) for url in URLS for n in range(25)]
    remote_rows += [
        (URLS[2], 100, '{"level": "1", "tit'),
        (URLS[2], 101, "[]"),
        (URLS[3], 100, ""),
    ]
    descriptors = [
        {"url": url} for url in [*URLS, URLS[0], "http://tables.example/dead"]
    ]
    detail_boards = sorted({make_item_key() for _ in range(45)})
    return {
        "table_manifest": MANIFEST,
        "directory_pages": [
            (1, json.dumps([7, {"url": None}, *descriptors])),
            (2, "<html>"),
            (4, json.dumps(descriptors[1:2])),
        ],
        "remote_rows": add_duplicates_and_shuffle(remote_rows),
        "local_lines": [
            (path, 2 * n, ",".join(header), make_csv_line(header))
            for path, header in HEADERS.items()
            for n in range(35)
        ],
        "hash_map": [
            (3 * n - 4, choice(hashes[:14]), *make_item_key()) for n in range(16)
        ],
        "map_documents": [
            *((n, make_map_document()) for n in range(5)),
            *edge_case_documents,
        ],
        "hash_lookup": [
            (item_hash, *make_item_key()) for item_hash in CHART_HASHES[4:20]
        ]
        + [
            (course, "course", str(n))
            for n, course in enumerate([*COURSE_HASHES, "0" * 32, "1" * 70])
        ],
        "api_rankings": add_duplicates_and_shuffle(
            [
                row
                for item_hash in hashes[1:] + MALFORMED_HASHES
                for row in make_fetch_rows(
                    (item_hash,), clear_codes, [9, 10, 50, 50, 0, None]
                )
            ]
        ),
        "detail_rankings": add_duplicates_and_shuffle(
            [
                row
                for key in detail_boards
                for row in make_fetch_rows(key, clear_labels, [19, 20, -3, None])
            ]
        ),
        "cached_rankings": add_duplicates_and_shuffle(
            [
                (*make_item_key(), *make_result(clear_codes), choice([9, 10, None]))
                for _ in range(500)
            ]
        ),
        "completed_items": [
            (*make_item_key(), at(days=-choice([20, 21]))) for _ in range(25)
        ],
        "api_incoming": make_incoming_rows(
            [(board,) for board in hashes[::2]], clear_codes, [9, 50, None]
        ),
        "detail_incoming": make_incoming_rows(
            detail_boards[::2], clear_labels, [19, 20]
        ),
    }
