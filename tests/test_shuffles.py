"""Tests for the data that large jobs shuffle when no table is small enough to broadcast."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, input_file_name, spark_partition_id
from lampboard.analytics.levels import player_level_progress
from lampboard.analytics.records import denormalize_records
from lampboard.models import scales
from lampboard.models.layout import laid_out
from lampboard.models.ratings import RatingModel, Ratings
from lampboard.operators.overlap import find_pairs_in_small_groups
from lampboard.queries import streams
from lampboard.schemas import ITEM_KEY
from lampboard.storage.scratch import materialize
from tests.helpers import at, get_final_plan, write_landing, to_sorted_tuples


@pytest.fixture(autouse=True)
def no_broadcasts(spark_settings):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the columns of each shuffle in the physical plan of ``df``, last shuffle first."""

    def walk_plan(node) -> list[set[str]]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk_plan(node.initialPlan())
        node_shuffles = (
            [set(node.schema().fieldNames())] if node.nodeName() == "Exchange" else []
        )
        children = map(node.children().apply, range(node.children().size()))
        return node_shuffles + [
            columns for child in children for columns in walk_plan(child)
        ]

    return walk_plan(df._jdf.queryExecution().executedPlan())


def test_small_group_pairing_shuffles_by_group_once(spark, spark_settings):
    # Only the empty table of hot members is below the broadcast threshold.
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    df = spark.range(20_000).selectExpr("id % 500 AS member", "id DIV 2 AS group")
    memberships = materialize(df, "memberships")
    pairs = find_pairs_in_small_groups(memberships, memberships.limit(0), 2)
    assert get_final_plan(pairs).count("- Exchange hashpartitioning(group") == 1
    assert to_sorted_tuples(pairs) == [(n + 1, n, 40) for n in range(0, 500, 2)]


@pytest.fixture
def outcomes(spark, monkeypatch) -> DataFrame:
    """Return outcomes for 400 players on the same 5 boards, with key broadcasting disabled."""
    monkeypatch.setattr("lampboard.operators.joins.MAX_BROADCAST_KEYS", 0)
    columns = "id div 5 AS player", "id % 5 AS board", "double(id % 3 = 0) AS outcome"
    return spark.range(2000).selectExpr(*columns)


def test_board_values_are_replicated_at_most_once_per_core(
    spark, spark_settings, outcomes
):
    n_cores = spark.sparkContext.defaultParallelism
    spark_settings({"spark.sql.shuffle.partitions": str(3 * n_cores)})
    with laid_out(outcomes, 5) as layout:
        assert layout.routes["board"].count() <= 5 * n_cores
        block_partitions = (
            layout.outcomes.select("block", spark_partition_id()).distinct().collect()
        )
        assert len({partition_id for _, partition_id in block_partitions}) == len(
            block_partitions
        )
        assert layout.outcomes.count() == 2000


def test_margins_join_board_ratings_before_final_shuffle(spark):
    df = spark.range(6).selectExpr(
        "string(id % 2) AS item_hash", "id div 2 AS player_id"
    )
    players = spark.range(2).selectExpr("id AS player_id", "id + 1d AS ability")
    boards = spark.range(1).selectExpr(
        "string(id) AS item_hash", "id + 0.5d AS difficulty"
    )
    margins = Ratings(players, boards, ["item_hash"]).with_margin(df)
    assert get_shuffle_columns(margins)[0] == {"item_hash", "player_id", "difficulty"}
    assert [margin for *_, margin in to_sorted_tuples(margins)] == [
        0.5,
        1.5,
        -0.5,
        1.0,
        2.0,
        0.0,
    ]


@pytest.fixture
def second_sweep(outcomes, monkeypatch) -> tuple[list[set[str]], str]:
    """Return the shuffle columns and final plan for the second sweep of a model fit."""
    captured, original_sweep = [], RatingModel._sweep

    def spy_sweep(model, layout, state):
        next_state = original_sweep(model, layout, state)
        if state is not None:
            captured.append(
                (
                    get_shuffle_columns(next_state),
                    get_final_plan(next_state.select("*")),
                )
            )
        return next_state

    monkeypatch.setattr(RatingModel, "_sweep", spy_sweep)
    with pytest.raises(RuntimeError, match="still move"):
        RatingModel(max_sweeps=2).fit(
            outcomes.toDF("player_id", "item", "outcome"), ["item"]
        )
    return captured[0]


def test_stored_ratings_are_only_shuffled_to_their_blocks(second_sweep):
    shuffles, _ = second_sweep
    rating_columns = {"ability", "difficulty", "value", "proposal_1"}
    rating_shuffles = [columns for columns in shuffles if columns & rating_columns]
    assert rating_shuffles and all("block" in columns for columns in rating_shuffles)


def test_player_update_does_not_reaggregate_boards(second_sweep):
    _, plan = second_sweep
    grouping_keys = re.findall(
        r"- Exchange hashpartitioning\((\w+)#.*\n.*partial_(?:sum|max)", plan
    )
    assert grouping_keys == ["player"]


def test_large_fit_writes_each_proposal_once(outcomes, monkeypatch):
    written_columns = set()
    original_write = type(outcomes).write

    def spy_write(df):
        written_columns.update(df.columns)
        return original_write.fget(df)

    monkeypatch.setattr(type(outcomes), "write", property(spy_write))
    with pytest.raises(RuntimeError, match="still move"):
        RatingModel(max_sweeps=2).fit(
            outcomes.toDF("player_id", "item", "outcome"), ["item"]
        )
    assert {name for name in written_columns if name.startswith("proposal")} == {
        "proposal_0"
    }


@pytest.fixture
def level(spark) -> DataFrame:
    rows = [("bms", "1", "A", "x"), ("bms", "1", "B", "x"), ("bms", "2", "A", "x")]
    return spark.createDataFrame(rows * 2, [*ITEM_KEY, "table_name", "level"])


def test_lamps_are_shuffled_without_level_names_or_counters(spark, level):
    lamps = spark.createDataFrame(
        [("bms", "1", 7, 2)], [*ITEM_KEY, "player_id", "lamp"]
    )
    progress = player_level_progress(lamps, level)
    player_shuffles = [
        columns for columns in get_shuffle_columns(progress) if "player_id" in columns
    ]
    assert {"player_id", "group", "lamp"} in player_shuffles
    assert not any("table_name" in columns for columns in player_shuffles)
    assert to_sorted_tuples(progress) == [
        (7, "A", "x", 2, 0, 1, 0, 0, 0, 1),
        (7, "B", "x", 1, 0, 1, 0, 0, 0, 0),
    ]


def test_records_are_shuffled_without_titles_or_table_names(spark, level):
    record = spark.createDataFrame(
        [("bms", "1", 7, 4, 2)], [*ITEM_KEY, "player_id", "pg", "gr"]
    )
    item = spark.createDataFrame(
        [("bms", "1", "Song", 10)], [*ITEM_KEY, "title", "num_notes"]
    )
    player = spark.createDataFrame([(7, "seven")], ["player_id", "name"])
    wide_df = denormalize_records(record, item, player, level)
    assert not any(
        "pg" in columns and columns & {"title", "tables"}
        for columns in get_shuffle_columns(wide_df)
    )
    assert to_sorted_tuples(wide_df) == [
        ("bms", "1", 7, 4, 2, "Song", 10, "seven", ("A", "B"), 0.5)
    ]


def test_hourly_intake_shuffles_landed_rows_once(spark, tmp_path, monkeypatch):
    shuffles = []
    original_write = type(spark.range(0)).write

    def spy_write(df):
        shuffles.extend(get_shuffle_columns(df))
        return original_write.fget(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(spy_write))
    rows = [
        ("board", player, "n", 3, 1, 1, 0, 9, at()) for player in (1, 1, 2, None, None)
    ]
    counts = streams.stream_hourly_intake(
        spark, write_landing(tmp_path, api_rankings=rows)
    )
    assert to_sorted_tuples(counts) == [("api", at(), 5, 1, 2, 2)]
    assert sum("minbp" in columns for columns in shuffles) == 1


def test_grade_training_and_prediction_share_materialized_player_list(
    spark, monkeypatch
):
    columns = "'bms' AS item_type", "string(id % 2) AS item_id", "id div 2 AS player_id"
    record = materialize(spark.range(6).selectExpr(*columns), "records")
    abilities = spark.range(2).selectExpr("id AS player_id", "double(id) AS ability")
    dan = spark.range(1, 2).selectExpr(
        "id AS player_id", "'A' AS dan_name", "4L AS dan"
    )
    monkeypatch.setattr(scales, "_rate", lambda *_: Ratings(abilities, None, ITEM_KEY))
    grades = scales.predict_grades(record, record.limit(0), dan)
    assert not set(grades.inputFiles()) & set(record.inputFiles())
    assert to_sorted_tuples(grades) == [
        (0, "A", None, True, 4.0),
        (1, "A", 4, False, 4.0),
        (2, "A", None, False, 4.0),
    ]


def test_level_estimation_colocates_lamps_by_item(
    spark, level, monkeypatch, many_partitions
):
    fit_inputs = []

    def fake_fit_lamps(lamps, board_key, _):
        fit_inputs.append(lamps.withColumn("file", input_file_name()).toPandas())
        boards = lamps.groupBy(*board_key).agg(avg("lamp").alias("difficulty"))
        return None, Ratings(None, boards, board_key)

    monkeypatch.setattr(scales, "fit_lamps", fake_fit_lamps)
    item_exprs = (
        "if(id < 0, 'course', 'bms') AS item_type",
        "string(least(id div 20, 40)) AS item_id",
    )
    record = spark.range(1600).selectExpr(
        *item_exprs, "xxhash64(id) AS player_id", "3L AS clear"
    )
    scales.estimate_levels(record, level)
    files_per_item = fit_inputs[0].groupby("item_id").file.nunique()
    assert len(fit_inputs[0]) == 1600
    assert files_per_item.drop("40").max() <= 2 < files_per_item["40"]
