"""End-to-end job tests, from input files to output files. All tables, URLs and players are synthetic."""

import csv
import json
from collections import Counter
from contextlib import suppress
from dataclasses import replace
from pathlib import Path

import pytest

from lampboard.cli import main
from lampboard.plans.catalog import CatalogPlan
from lampboard.plans.collection import LeaderboardStore
from lampboard.plans.settings import RunSettings
from lampboard.plans.stored_map import StoredMap
from lampboard.schemas import FEED_TABLES, PUBLISHED_SCHEMAS
from lampboard.sources.landing import LandingZone
from lampboard.storage.versions import VersionedTable, VersionedFolder
from lampboard.storage.work_folder import WorkFolder
from tests.helpers import (
    assert_tables_equal,
    at,
    to_multiset,
    write_landing,
    write_multi_file_landing,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.messy_tables import generate_messy_tables

URL = "http://tables.example/songs"
BROKEN_URL = "http://tables.example/broken"
RAW_ROWS = {
    "local_lines": None,
    "directory_pages": [
        (1, json.dumps([{"url": BROKEN_URL}, {"url": URL}])),
        (2, "<html>"),
    ],
    "remote_rows": [
        (URL, 0, '{"md5": "old", "level": "★1", "title": "霧, part 2"}'),
        (URL, 1, '{"md5": "new", "bmsid": 8, "level": "★2", "title": "Dawn"}'),
        (URL, 2, '{"md5": "unknown", "bmsid": 3, "level": "★3", "title": "Unplayed"}'),
        (BROKEN_URL, 0, '{"md5": "x", "bmsid": 4, "level": "1", "title": "t"}'),
        (BROKEN_URL, 1, '{"md5": '),
    ],
    "hash_lookup": [("new", "bms", "10")],
    "map_documents": [
        (1, '{"theirs": ["bms", 5], "old": ["course", "6"], "short": ["bms"]}')
    ],
    "api_rankings": [
        ("old", 9, "NA", 4, 90, 5, 1, 100, at()),
        ("new", 10, ' "Q" ', 1, 10, 2, 30, 200, at()),
    ],
    "detail_rankings": [
        ("course", "9", 9, "NA", "HARD", 300, 50, 7, 801, at()),
        ("course", "9", 10, ' "Q" ', "NORMAL", 200, 50, 70, 800, at()),
    ],
    "cached_rankings": [
        ("bms", "9", 7, "Earlier", 2, 1, 1, 1, 100),
        ("bms", "10", 7, "Half written", 2, 1, 1, 1, 200),
    ],
    "completed_items": [("bms", "9", at(days=-9))],
}
EXPECTED_RELEASE = {
    "item": [
        ["bms", "10", "new", "Dawn", "200"],
        ["bms", "9", "old", "霧, part 2", "100"],
        ["course", "9", "", "Fifth", "400"],
    ],
    "player": [["10", ' "Q" '], ["9", "NA"]],
    "record": [
        ["bms", "10", "10", "1", "10", "2", "30"],
        ["bms", "9", "9", "4", "90", "5", "1"],
        ["course", "9", "10", "3", "200", "50", "70"],
        ["course", "9", "9", "4", "300", "50", "7"],
    ],
    "level": [
        ["bms", "10", "Songs", "★2"],
        ["bms", "3", "Songs", "★3"],
        ["bms", "9", "Songs", "★1"],
        ["course", "9", "Grades", "5"],
    ],
    "dan": [["10", "Grades", "5"], ["9", "Grades", "5"]],
}
UPDATED_MAP = [(0, "old", "bms", "9"), (1, "new", "bms", "10")]


@pytest.fixture
def settings(tmp_path) -> RunSettings:
    """Return settings for a strict run with a CSV manifest, a CSV grade table and a JSON map."""
    manifest = f"name,path,is_dan\nSongs,{BROKEN_URL},0\nSongs,{URL},0\nGrades,./grades.csv,1\n"
    (tmp_path / "list.csv").write_text(manifest)
    (tmp_path / "grades.csv").write_text(
        "item_type,item_id,level,title\ncourse,9,5,Fifth\n"
    )
    (tmp_path / "map.json").write_text('{"old": ["bms", "9"]}')
    landing = write_landing(tmp_path / "landing", **RAW_ROWS)
    paths = (str(tmp_path / name) for name in ("list.csv", "map.json", "work"))
    return RunSettings(landing, *paths)


def run_build(settings: RunSettings, output: Path, *options: str) -> int:
    paths = [
        settings.landing,
        settings.manifest,
        settings.hash_map,
        settings.work,
        str(output),
    ]
    return main(["build", *paths, *options])


def read_published_lines(spark, output: Path, name: str) -> list[list[str]]:
    lines = []
    for path in sorted(
        Path(VersionedFolder(spark, output).require_current(), name).glob("*.csv")
    ):
        with open(path, newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == PUBLISHED_SCHEMAS[name].names
        lines += rows
    return lines


def read_published_tables(spark, output: Path) -> dict:
    return {
        name: sorted(read_published_lines(spark, output, name))
        for name in PUBLISHED_SCHEMAS
    }


def corrupt_tables(folder: Path, *tables: str) -> None:
    """Overwrite the Parquet files of ``tables`` with invalid data so that reads fail."""
    for path in (folder / f"{name}.parquet" for name in tables):
        for file in path.iterdir() if path.is_dir() else [path]:
            file.write_bytes(b"no longer a Parquet file")


def stored_map(spark, settings: RunSettings) -> list[tuple]:
    return to_sorted_tuples(StoredMap.at(spark, settings.hash_map).read())


def test_repeated_builds_publish_identical_tables_and_map(spark, settings, tmp_path):
    for work_dir in ("first", "second"):
        assert (
            run_build(
                replace(settings, work=str(tmp_path / work_dir)), tmp_path / "out"
            )
            == 0
        )
        assert read_published_tables(spark, tmp_path / "out") == EXPECTED_RELEASE
        assert stored_map(spark, settings) == UPDATED_MAP
    assert Path(settings.hash_map).read_text() == '{"old": ["bms", "9"]}'

    for options, expected_ids in (
        ([], ["9", "10", "9"]),
        (["--text-ids"], ["10", "9", "9"]),
    ):
        sorted_output = tmp_path / "sorted"
        paths = [str(tmp_path / "out"), settings.manifest, str(sorted_output)]
        assert main(["export", *paths, *options]) == 0
        assert [
            row[1] for row in read_published_lines(spark, sorted_output, "item")
        ] == expected_ids
        assert [
            row[0] for row in read_published_lines(spark, sorted_output, "player")
        ] == ["9", "10"]
        assert [
            row[0] for row in read_published_lines(spark, sorted_output, "dan")
        ] == ["10", "9"]


def test_repaired_source_is_reloaded_in_same_work_folder(spark, settings, tmp_path):
    valid_csv = (tmp_path / "grades.csv").read_text()
    (tmp_path / "grades.csv").write_text(valid_csv + "too,many,fields,in,this,line\n")
    assert run_build(settings, tmp_path / "out") == 1
    (tmp_path / "grades.csv").write_text(valid_csv)
    assert run_build(settings, tmp_path / "out") == 0
    assert read_published_tables(spark, tmp_path / "out") == EXPECTED_RELEASE


def test_nothing_is_published_when_one_table_fails(spark, settings, tmp_path, capsys):
    (tmp_path / "grades.csv").write_text(
        "item_type,item_id,level,title\ncourse,9,master,Last\n"
    )
    assert run_build(settings, tmp_path / "out") == 1
    assert "'master', which is not an integer" in capsys.readouterr().err
    assert VersionedFolder(spark, tmp_path / "out").current() is None
    assert stored_map(spark, settings) == UPDATED_MAP[:1]


def test_error_names_missing_landing_table(spark, tmp_path, capsys):
    assert main(["query", "best_records", str(tmp_path)]) == 1
    assert "api_rankings.parquet" in capsys.readouterr().err


def test_imported_cache_is_used_only_for_completed_items(spark, settings, tmp_path):
    assert run_build(settings, tmp_path / "out", "--take-over-cache") == 0
    players = read_published_tables(spark, tmp_path / "out")["player"]
    assert players == [["10", ' "Q" '], ["7", "Earlier"], ["9", "NA"]]
    charts = [
        row[:3]
        for row in read_published_tables(spark, tmp_path / "out")["record"]
        if row[0] == "bms"
    ]
    assert charts == [["bms", "10", "10"], ["bms", "9", "7"]]


def test_interrupted_collection_resumes_without_data_loss_or_duplicates(
    spark, tmp_path
):
    started_batches = []

    class InterruptingPlan(CatalogPlan):
        def feed_part(self, part, n_parts):
            started_batches.append(part)
            if started_batches == [0, 1, 2]:
                raise InterruptedError
            return super().feed_part(part, n_parts)

    landing = write_multi_file_landing(
        tmp_path, generate_messy_tables(seed=1), n_files=12
    )
    settings = RunSettings.ad_hoc(spark, landing, batches=4)

    def run_collection():
        plan = InterruptingPlan(spark, settings)
        return LeaderboardStore(plan.work).complete(plan)

    LeaderboardStore(WorkFolder(spark, settings.work)).take_over(
        LandingZone(spark, landing)
    )
    with pytest.raises(InterruptedError):
        run_collection()
    resumed = run_collection()
    assert started_batches == [0, 1, 2, 2, 3]
    assert_tables_equal(resumed, run_reference_sql("resume_collection", landing))
    corrupt_tables(Path(landing), *FEED_TABLES)
    assert to_multiset(run_collection()) == to_multiset(
        resumed.replace("feed", "cache", "origin")
    )


def test_batches_read_each_feed_file_once(spark, tmp_path):
    plan = CatalogPlan.ad_hoc(
        spark,
        write_multi_file_landing(tmp_path, generate_messy_tables(seed=1), n_files=12),
    )
    assert sum(
        (to_multiset(plan.feed_part(n, 8)) for n in range(8)), Counter()
    ) == to_multiset(plan.feed)
    corrupt_tables(tmp_path / "api_rankings.parquet", "part-000")
    readable_batches = []
    for n in range(8):
        with suppress(Exception):
            readable_batches.append(plan.feed_part(n, 8).toArrow())
    assert len(readable_batches) == 7


def test_strict_run_loads_tables_from_both_landed_lines_and_source_files(
    spark, settings, tmp_path
):
    with open(settings.manifest, "a") as manifest:
        manifest.write("Extra,extra.csv,0\n")
    (tmp_path / "extra.csv").write_text(
        "item_type,item_id,level,title\nbms,9,outdated,t\n"
    )
    lines = [
        (f"{tmp_path}/extra.csv", 1, "item_type,item_id,level,title", "bms,9,landed,t")
    ]
    write_landing(Path(settings.landing), **{**RAW_ROWS, "local_lines": lines})
    assert run_build(settings, tmp_path / "out") == 0
    levels = sorted([*EXPECTED_RELEASE["level"], ["bms", "9", "Extra", "landed"]])
    assert read_published_tables(spark, tmp_path / "out") == {
        **EXPECTED_RELEASE,
        "level": levels,
    }


def test_rerun_uses_updated_map(spark, settings, tmp_path):
    assert run_build(settings, tmp_path / "out") == 0
    assert main(["merge-maps", settings.landing, settings.hash_map, settings.work]) == 0
    assert run_build(settings, tmp_path / "out") == 0

    def remap_item(rows):
        return sorted(
            ["course", "6", *row[2:]] if row[:2] == ["bms", "9"] else row
            for row in rows
        )

    assert (0, "old", "course", "6") in stored_map(spark, settings)
    assert read_published_tables(spark, tmp_path / "out") == {
        name: remap_item(t) for name, t in EXPECTED_RELEASE.items()
    }


def test_map_jobs_reject_work_folder_reuse_with_different_landing(
    spark, settings, tmp_path, capsys
):
    other_landing = write_landing(tmp_path / "other", **RAW_ROWS)
    for landing, exit_code in ((settings.landing, 0), (other_landing, 1)):
        directory = LandingZone(spark, landing).path("directory_pages")
        output = str(tmp_path / "first")
        assert (
            main(["merge-maps", landing, settings.hash_map, settings.work]) == exit_code
        )
        assert (
            main(["bootstrap-map", landing, directory, settings.work, output])
            == exit_code
        )
    assert capsys.readouterr().err.count("belongs to a run with") == 2


def test_update_map_accepts_parameter_file_and_is_idempotent(spark, settings, tmp_path):
    params_path = tmp_path / "parameters.json"
    names = ("landing", "manifest", "hash_map", "work")
    params_path.write_text(
        json.dumps({name: getattr(settings, name) for name in names})
    )
    for _ in range(2):
        assert main(["update-map", str(params_path)]) == 0
        assert stored_map(spark, settings) == UPDATED_MAP
    unresolved = WorkFolder(spark, settings.work).table("unresolved_hashes").read()
    assert to_sorted_tuples(unresolved) == [("unknown", 1)]


def test_rejects_parameter_file_with_unknown_key(spark, tmp_path, capsys):
    (tmp_path / "parameters.json").write_text('{"manifests": "x"}')
    assert main(["update-map", str(tmp_path / "parameters.json")]) == 1
    assert "manifests" in capsys.readouterr().err


def test_bootstrap_logs_skipped_sources_and_reuses_loaded_data(
    spark, settings, tmp_path, caplog
):
    directory = LandingZone(spark, settings.landing).path("directory_pages")
    command = [
        "bootstrap-map",
        settings.landing,
        directory,
        settings.work,
        str(tmp_path / "map"),
    ]
    for _ in range(2):
        assert main(command) == 0
        (path,) = Path(StoredMap(spark, tmp_path / "map").location()).glob("*/part-*")
        assert path.read_text() == '{"new":["bms","8"],"unknown":["bms","3"]}\n'
        write_landing(Path(settings.landing))
    assert f"Skipped {BROKEN_URL}, which is unreadable" in caplog.messages
    assert "Directory page 2 is not a JSON array" in caplog.messages


def test_merging_maps_quarantines_invalid_entries(spark, settings):
    assert main(["merge-maps", settings.landing, settings.hash_map, settings.work]) == 0
    assert stored_map(spark, settings) == [
        (0, "old", "course", "6"),
        (1, "theirs", "bms", "5"),
    ]
    quarantine = WorkFolder(spark, settings.work).table("quarantined_entries").read()
    assert to_sorted_tuples(quarantine) == [(1, 2, "short")]


def test_exports_parquet_map_as_json(spark, tmp_path):
    write_landing(
        tmp_path,
        hash_map=[(5, "b", "bms", "1"), (7, "a", "bms", "2"), (9, "b", "course", "3")],
    )
    assert main(["export-map", f"{tmp_path}/hash_map.parquet", f"{tmp_path}/json"]) == 0
    (path,) = Path(StoredMap(spark, tmp_path / "json").location()).glob("*/part-*")
    assert path.read_text() == '{"b":["course","3"],"a":["bms","2"]}\n'


def test_every_feed_row_is_either_accepted_or_quarantined(spark, messy_dir, tmp_path):
    api_feed = LandingZone(spark, messy_dir).verified_table("api_rankings")
    assert main(["validate-feed", messy_dir, str(tmp_path)]) == 0
    version = VersionedFolder(spark, tmp_path).current()
    accepted = spark.read.parquet(f"{version}/accepted")
    quarantine = spark.read.parquet(f"{version}/quarantine")
    assert to_multiset(accepted) + to_multiset(
        quarantine.drop("reasons")
    ) == to_multiset(api_feed)


def test_cli_runs_queries_and_streams(spark, settings, tmp_path, capsys):
    assert (
        main(["query", "best_records", settings.landing, f"--output={tmp_path}/best"])
        == 0
    )
    assert VersionedTable(spark, tmp_path / "best").read().count() == 2
    params_path = tmp_path / "parameters.json"
    params_path.write_text(json.dumps(vars(settings)))
    assert main(["stream", "note_counts", str(params_path)]) == 0
    assert "winner_votes" in capsys.readouterr().out
