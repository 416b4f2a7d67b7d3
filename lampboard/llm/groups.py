"""Group near-duplicate documents by connected component."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from lampboard.operators.joins import join_summary


def with_group(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``group`` of each row's ``node``, using the output of ``connected_components``."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("group", coalesce("smallest", "node")).drop("smallest")


def with_group_minimum(
    nodes: DataFrame, components: DataFrame, column: str
) -> DataFrame:
    """Replace ``column`` in ``nodes`` with its minimum value within each node's group."""
    grouped = with_group(nodes, components)
    group_minimums = grouped.groupBy("group").agg(F.min(column).alias(column))
    return join_summary(grouped.drop(column), group_minimums, "group").drop("group")
