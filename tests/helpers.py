"""Test helpers for starting Spark, building small tables and comparing results."""

import io
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lampboard.queries.registry import Query
from lampboard.queries.statements import load_statement
from lampboard.schemas import FEED_TABLES, LANDING_SCHEMAS
from lampboard.session import build_session


def build_local_session() -> SparkSession:
    """Build a Spark session that uses all local cores."""
    return build_session(
        "lampboard-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@contextmanager
def side_by_side(
    spark: SparkSession, cases: Iterable[tuple[Query, str]]
) -> Iterator[Callable[[Query, str], pa.Table]]:
    """Run ``(query, data_dir)`` cases concurrently, since one small query leaves most cores idle.

    Yields a function that blocks until a given case finishes and returns its result.
    """

    def run_query(query: Query, data_dir: str) -> pa.Table:
        return query(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    futures = {case: pool.submit(run_query, *case) for case in cases}
    try:
        yield lambda query, data_dir: futures[query, data_dir].result()
    finally:
        pool.shutdown(cancel_futures=True)


def at(**offset) -> datetime:
    """Return a timestamp offset from the first night of data collection."""
    return datetime(2024, 3, 1, 20, tzinfo=UTC) + timedelta(**offset)


def make_landing_table(name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples, using the schema of the landing table ``name``."""
    schema = to_arrow_schema(LANDING_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_landing(landing_dir: Path, **tables) -> str:
    """Write the given rows to a landing directory. Omitted tables are written empty."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for name in LANDING_SCHEMAS:
        if (rows := tables.get(name, [])) is not None:
            pq.write_table(
                make_landing_table(name, rows), landing_dir / f"{name}.parquet"
            )
    return str(landing_dir)


def add_landing_file(landing_dir: Path, name: str, table: pa.Table) -> None:
    """Atomically add a file to the landing table ``name``, so streams never see a partial write."""
    table_dir = landing_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    target_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(table, landing_dir / "incoming")
    (landing_dir / "incoming").rename(target_path)


def write_multi_file_landing(landing_dir: Path, tables: dict, n_files: int) -> str:
    """Like ``write_landing``, but distribute each feed's rows round-robin over ``n_files`` files."""
    for name in FEED_TABLES:
        for i in range(n_files):
            add_landing_file(
                landing_dir, name, make_landing_table(name, tables[name][i::n_files])
            )
    return write_landing(landing_dir, **{**tables, **dict.fromkeys(FEED_TABLES)})


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in LANDING_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL for the query ``name`` in DuckDB."""
    return connect_duckdb(data_dir).sql(load_statement(name)).to_arrow_table()


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("\n+- == Initial Plan ==")[0]


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    stages += map(status_store.lastStageAttempt, stage_ids)


def to_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, with arrays as tuples and timestamps in UTC."""
    arrow = table.toArrow() if isinstance(table, DataFrame) else table
    columns = (
        [tuple(v) if isinstance(v, list) else v for v in c.to_pylist()]
        for c in arrow.columns
    )
    return sorted(zip(*columns, strict=True), key=_sort_key)


def to_multiset(table: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(to_sorted_tuples(table))


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
