"""Base class for streaming jobs: shared sources, work directory and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lampboard.operators.rankings import conform_api_feed, union_feeds
from lampboard.plans.catalog import CatalogPlan
from lampboard.plans.settings import RunSettings
from lampboard.session import apply_defaults
from lampboard.storage.scratch import IterationState
from lampboard.streaming.table import MergeFunction, StreamTable

# State grows unbounded without a watermark, so keep it in RocksDB instead of on the executor heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that reads from the landing directory.

    Its checkpoint and tables are stored in the work directory. Restarting with the same work
    directory resumes from the checkpoint.
    """

    name: str

    def __init__(
        self,
        spark: SparkSession,
        settings: RunSettings,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.plan = CatalogPlan(spark, settings)
        self.fixed: dict[str, DataFrame] = {}
        self._files_per_batch = files_per_batch
        self._batch_scratch = IterationState(self.name)

    @abstractmethod
    def changes(self) -> DataFrame:
        """Build the streaming DataFrame whose new or updated rows are passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of ``changes``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last stored batch."""

    def fixed_tables(self) -> dict[str, Callable[[], DataFrame]]:
        """Return builders for the static tables that are joined to every batch.

        The tables are materialized before the job first starts and are never refreshed.
        ``store`` accesses them through ``fixed``.
        """
        return {}

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the streaming query, passing any options to ``DataStreamWriter.trigger``."""
        apply_defaults(self.spark, STATE_DEFAULTS)
        for name, build_fn in self.fixed_tables().items():
            self.fixed[name] = self.plan.work.stage(name, build_fn)
        writer = (
            self._changes.writeStream.outputMode("update")
            .option("checkpointLocation", self.plan.work.path(self.name, "checkpoint"))
            .foreachBatch(self.store)
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query and return the ``result``."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    @cached_property
    def _changes(self) -> DataFrame:
        return self.changes()

    def _table(
        self,
        name: str,
        merge_fn: MergeFunction,
        schema: StructType | str | None = None,
        **options
    ) -> StreamTable:
        """Create a ``StreamTable`` for this job, defaulting to the schema of ``changes``."""
        table_dir = self.plan.work.path(self.name, name)
        return StreamTable(
            self.spark, table_dir, schema or self._changes.schema, merge_fn, **options
        )

    def _keep_for_batch(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate DataFrame, replacing the one from the previous batch."""
        materialized_df, _ = self._batch_scratch.save(df)
        return materialized_df

    def _landed(self, name: str) -> DataFrame:
        return self.plan.landing.stream(name, self._files_per_batch)

    def _api_feed(self) -> DataFrame:
        return conform_api_feed(self._landed("api_rankings"))

    def _both_feeds(self) -> DataFrame:
        api_df = self._landed("api_rankings")
        detail_df = self._landed("detail_rankings")
        return union_feeds(api_df, detail_df, self.plan.settings.clear_labels)
