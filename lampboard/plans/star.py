"""Build the five star schema tables of the warehouse, the second phase of a run."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lampboard.operators import grades, rankings
from lampboard.operators.joins import prune_scan
from lampboard.operators.votes import count_votes
from lampboard.plans.catalog import CatalogPlan
from lampboard.plans.collection import get_current_rankings
from lampboard.schemas import ITEM_KEY, PUBLISHED_SCHEMAS
from lampboard.storage.scratch import materialize


class Star:
    """Star schema: the ``record`` fact table and ``item``, ``player``, ``level``, ``dan`` dimensions."""

    def __init__(self, plan: CatalogPlan, rankings_df: DataFrame):
        self.plan = plan
        self.rankings = rankings_df

    @classmethod
    def ad_hoc(cls, spark: SparkSession, landing: str) -> "Star":
        """Build the star schema directly from the feeds in a landing folder."""
        plan = CatalogPlan.ad_hoc(spark, landing)
        return cls(plan, get_current_rankings(plan.items, plan.feed))

    def stored(self, *columns: str) -> "Star":
        """Return a copy backed by materialized rankings, for reuse across several tables.

        ``columns`` lists the columns to keep in addition to the item key and ``player_id``.
        """
        projected = self.rankings.select(*ITEM_KEY, "player_id", *columns)
        return Star(self.plan, materialize(projected, "rankings"))

    @cached_property
    def item(self) -> DataFrame:
        """The listed items that have a leaderboard."""
        note_counts = rankings.note_counts(rankings.count_note_votes(self.rankings))
        return rankings.build_item_table(self.plan.items, note_counts)

    @cached_property
    def player(self) -> DataFrame:
        """The players with at least one record."""
        return rankings.build_player_table(self.rankings)

    @cached_property
    def record(self) -> DataFrame:
        """The current records of all listed items."""
        return rankings.build_record_table(self.rankings)

    @property
    def level(self) -> DataFrame:
        """Each item's level in each difficulty table."""
        return self.plan.levels

    @cached_property
    def dan(self) -> DataFrame:
        """Each player's grade in each grade table."""
        return grades.compute_player_grades(
            self.rankings, self.plan.graded, self.plan.settings.strict
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all five tables, keyed by name."""
        return {name: getattr(self, name) for name in PUBLISHED_SCHEMAS}


def build_items_from_feeds(plan: CatalogPlan) -> DataFrame:
    """Build only the ``item`` table, without collecting the leaderboards."""
    return rankings.build_item_table(
        plan.items, rankings.note_counts(count_note_votes_from_feeds(plan))
    )


def count_note_votes_from_feeds(plan: CatalogPlan) -> DataFrame:
    """Aggregate note count votes per fetch in a single pass, without shuffling raw feed rows."""
    vote_counts = materialize(
        count_votes(plan.feed, rankings.FETCH_KEY, "num_notes"), "tallies"
    )
    return rankings.get_fetch_rows(
        rankings.get_latest_fetches(plan.items, vote_counts), vote_counts
    )


def get_graded_rankings(plan: CatalogPlan) -> DataFrame:
    """Return the leaderboards of graded items, pruning the scan to skip most of the feed data."""
    feed = prune_scan(
        plan.feed, rankings.map_items_to_boards(plan.graded_items), "board_id"
    )
    return get_current_rankings(plan.graded_items, feed)


def build_grades_from_feeds(plan: CatalogPlan) -> DataFrame:
    """Build only the ``dan`` table, collecting just the leaderboards of graded items."""
    return Star(plan, get_graded_rankings(plan)).dan
