"""Streaming majority votes. Winners are recomputed only for keys that received new votes."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampboard.functions.missing import all_not_null
from lampboard.operators.rankings import count_name_votes
from lampboard.operators.votes import count_votes, majority_vote
from lampboard.streaming.job import StreamJob
from lampboard.streaming.table import StreamTable, bucket_by_hash, merge_latest_by_key

_VOTE_KEY = ["item_hash", "player_id", "num_notes"]


def _sum_votes(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("item_hash", "num_notes").agg(F.sum("votes").alias("votes"))


class PlayerNameStream(StreamJob):
    """Maintain each player's most frequent name across all rows of both feeds."""

    name = "player_names"

    @cached_property
    def tallies(self) -> StreamTable:
        """The vote count per player and name, as computed by the stateful aggregation."""
        merge_fn = merge_latest_by_key("player_id", "name")
        return self._table("tallies", merge_fn, bucket=bucket_by_hash("player_id"))

    @cached_property
    def players(self) -> StreamTable:
        """The most frequent name of each player."""
        schema = "player_id long, name string, name_votes long, n_votes long"
        return self._table("players", merge_latest_by_key("player_id"), schema)

    def changes(self) -> DataFrame:
        return count_name_votes(self._both_feeds())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        vote_counts_df = self.tallies.apply_to_groups(batch_df, batch_id, ["player_id"])
        winners_df = majority_vote(vote_counts_df, ["player_id"], "name")
        self.players.apply(
            winners_df.withColumnRenamed("winner_votes", "name_votes"), batch_id
        )

    def result(self) -> DataFrame:
        return self.players.read()


class NoteCountStream(StreamJob):
    """Maintain each board's note count by majority vote, with one vote per player and value.

    Votes are deduplicated against a table of earlier votes, and only new ones are added to the
    running counts. Streaming ``dropDuplicates`` would send all duplicates of a row to one task,
    because it cannot deduplicate before the shuffle.
    """

    name = "note_counts"

    @cached_property
    def ballots(self) -> StreamTable:
        """The distinct note counts that each player has reported for each board."""
        return self._table("ballots", lambda df: df, bucket=bucket_by_hash("item_hash"))

    @cached_property
    def tallies(self) -> StreamTable:
        """The vote count per board and note count."""
        schema = "item_hash string, num_notes long, votes long"
        return self._table(
            "tallies", _sum_votes, schema, bucket=bucket_by_hash("item_hash")
        )

    @cached_property
    def counts(self) -> StreamTable:
        """The note count with the most votes for each board."""
        schema = "item_hash string, num_notes long, winner_votes long, n_votes long"
        return self._table("counts", merge_latest_by_key("item_hash"), schema)

    def changes(self) -> DataFrame:
        return self._api_feed().select(*_VOTE_KEY).filter(all_not_null(*_VOTE_KEY))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        votes_df = batch_df.distinct()
        if batch_id > 0:
            votes_df = self._keep_for_batch(votes_df)
            votes_df = votes_df.join(
                self.ballots.read(batch_id, only=votes_df), _VOTE_KEY, "left_anti"
            )
        delta_df = count_votes(
            self.ballots.apply(votes_df, batch_id), ["item_hash"], "num_notes"
        )
        vote_counts_df = self.tallies.apply_to_groups(delta_df, batch_id, ["item_hash"])
        self.counts.apply(
            majority_vote(vote_counts_df, ["item_hash"], "num_notes"), batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.read()
