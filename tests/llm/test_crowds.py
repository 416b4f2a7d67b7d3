"""Data skew tests: a synthetic document fills a third of the rows and must be split across tasks."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, struct

from lampboard.llm.frames import (
    annotate_with_row_number,
    document_key,
    has_skewed_ids,
    store,
)
from lampboard.llm.mixing import MixtureConfig, plan_mixture
from lampboard.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import collect_records, with_conflicting_columns

N_ROWS = 6_000


@pytest.fixture(autouse=True)
def miniature_cluster(spark_settings):
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        }
    )


@pytest.fixture(scope="module")
def docs(spark) -> DataFrame:
    ids_df = spark.range(0, N_ROWS, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) doc_id"
    )
    return ids_df.selectExpr(
        "doc_id",
        "'page ' || doc_id text",
        "'web' source",
        "sha2(string(id), 512) visit",
    )


def collect_and_check_skew(result: DataFrame) -> list[dict]:
    """Collect all rows and assert that no single partition holds every row of the hot key."""
    rows = collect_records(result.withColumn("task", spark_partition_id()))
    assert len(rows) == N_ROWS
    assert max(Counter(row["task"] for row in rows).values()) < N_ROWS / 4
    return rows


def test_detects_skew_only_when_many_rows_share_an_id(docs):
    assert [
        has_skewed_ids(docs.filter(condition))
        for condition in ("true", "doc_id > 0", "false")
    ] == [1, 0, 0]


def test_hot_key_rows_get_unique_row_numbers(docs):
    docs = with_conflicting_columns(docs, "turn", "rank", "position")
    counts_df = store(docs.groupBy(*document_key()).count(), "findings")
    numbered_df = annotate_with_row_number(
        docs,
        counts_df,
        lambda stats, row_number: struct(
            row_number.alias("nth"), stats["count"].alias("of")
        ),
    )
    assert numbered_df.columns == [*docs.columns, "nth", "of"]
    expected_hot_key = {(n + 1, N_ROWS // 3): 1 for n in range(N_ROWS // 3)}
    actual = Counter(
        (row["nth"], row["of"]) for row in collect_and_check_skew(numbered_df)
    )
    assert actual == {**expected_hot_key, (1, 1): N_ROWS * 2 // 3}


def test_mixture_distributes_copies_across_hot_key_rows(docs):
    planned_rows = collect_and_check_skew(
        plan_mixture(docs, MixtureConfig([1], scale=1.25, fan_in=5_000))
    )
    assert Counter(row["copies"] for row in planned_rows if row["doc_id"] == 0) == {
        1: 1_500,
        2: 500,
    }


def test_hot_key_is_written_by_multiple_tasks(spark, docs, tokenizer_dir, tmp_path):
    output_dir = tmp_path / "tokens"
    write_token_files(
        docs,
        str(output_dir),
        str(tokenizer_dir / "byte_bpe_50k.json"),
        TokenFileLayout(end_id=0),
    )
    rows = sorted(
        collect_records(read_token_files(spark, str(output_dir))),
        key=lambda row: row["start"],
    )
    assert [row["doc_id"] for row in rows] == sorted(
        n if n % 3 else 0 for n in range(N_ROWS)
    )
    (first_partition,) = output_dir.glob("part=000000/until=*")
    assert int(first_partition.name.removeprefix("until=")) < rows[N_ROWS // 4]["start"]
