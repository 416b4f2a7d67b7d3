"""Test the queries that have a SQL equivalent against that SQL, run in DuckDB."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lampboard.llm import queries, statements
from tests.helpers import assert_tables_equal


@pytest.fixture(scope="module")
def data_dir(tiny_dir, tmp_path_factory) -> str:
    """Return a directory holding the tiny dataset plus a noisy copy of each embedding."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    (corpus_dir / "documents.parquet").symlink_to(f"{tiny_dir}/documents.parquet")
    embeddings = pq.read_table(f"{tiny_dir}/embeddings.parquet")
    add_noise = np.random.default_rng(1).normal
    noisy_copies = [
        row
        | {
            "vec_id": -1 - row["vec_id"],
            "embedding": add_noise(row["embedding"], 0.05).tolist(),
        }
        for row in embeddings.to_pylist()
    ]
    combined = pa.concat_tables(
        [embeddings, pa.Table.from_pylist(noisy_copies, embeddings.schema)]
    )
    pq.write_table(combined, corpus_dir / "embeddings.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages, statements.REPEATED_PASSAGES),
        (queries.near_duplicate_documents, statements.NEAR_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_embeddings, statements.NEAR_DUPLICATE_EMBEDDINGS),
    ],
    ids=["passages", "documents", "embeddings"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    expected = connection.sql(statement).to_arrow_table()
    result = query(spark, data_dir)
    assert_tables_equal(result.select(result.columns[: expected.num_columns]), expected)
