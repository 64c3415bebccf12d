"""Graph representations of friendships and page visits."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.graph.circles import PartitionedAdjacency
from kithlens.graph.links import LinkIndex
from kithlens.operators.aggregates import count_by
from kithlens.operators.edges import degree, mirror_edges, with_ordered_endpoints
from kithlens.operators.joins import left_join_default
from kithlens.sources.tables import load_table
from kithlens.storage.scratch import materialize


def friend_pairs(friendships: DataFrame) -> DataFrame:
    """Return deduplicated friendship edges (low_id, high_id), excluding self-loops."""
    return (
        with_ordered_endpoints(friendships, "person_a", "person_b")
        .select("low_id", "high_id")
        .distinct()
    )


def visit_links(access_log: DataFrame) -> DataFrame:
    """Return visitor-to-page edges (source, target, visits), excluding null ids and self-visits."""
    visits = access_log.filter(F.col("by_who") != F.col("what_page"))
    return count_by(visits, ["by_who", "what_page"]).toDF("source", "target", "visits")


class FriendGraph:
    """Undirected friendship graph without self-loops or duplicate edges. Users do not need a profile.

    Tables are materialized on first use, so jobs on the same graph can reuse them and
    adaptive query execution can split joins skewed by high-degree users.
    """

    def __init__(self, pairs: DataFrame):
        self.spark = pairs.sparkSession
        self._pairs = pairs

    @classmethod
    def of(cls, friendships: DataFrame) -> "FriendGraph":
        """Build the graph from a friendships table."""
        return cls(friend_pairs(friendships))

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "FriendGraph":
        """Load the graph from the friendships table in `data_dir`."""
        return cls.of(load_table(spark, data_dir, "friendships"))

    @cached_property
    def pairs(self) -> DataFrame:
        """Undirected edges (low_id, high_id), one row per friendship."""
        return materialize(self._pairs.select("low_id", "high_id"))

    @cached_property
    def links(self) -> DataFrame:
        """Directed edges (id, friend), with each friendship in both directions."""
        return mirror_edges(self.pairs, "low_id", "high_id").toDF("id", "friend")

    @cached_property
    def degrees(self) -> DataFrame:
        """Each user's distinct friend count, as (id, friends)."""
        return materialize(degree(self.pairs, "low_id", "high_id", "friends"))

    @cached_property
    def circles(self) -> PartitionedAdjacency:
        """Closed neighbourhoods (each user plus their friends), partitioned for vectorized processing."""
        return PartitionedAdjacency(self.links)

    def link_index(self) -> LinkIndex:
        """Build an edge index for iterative jobs."""
        return LinkIndex(self.links.toDF("source", "target"))

    def mark_friends(self, pairs: DataFrame, a_col: str, b_col: str) -> DataFrame:
        """Add `are_friends`, which is true if the ids in `a_col` and `b_col` share an edge."""
        friends = self.links.toDF(a_col, b_col).withColumn("are_friends", F.lit(True))
        return left_join_default(pairs, friends, [a_col, b_col], {"are_friends": False})

    def with_degrees(
        self, pairs: DataFrame, a_col: str = "low_id", b_col: str = "high_id"
    ) -> DataFrame:
        """Add `friends_a` and `friends_b`, the degrees of the ids in `a_col` and `b_col` (0 if not in the graph)."""
        for id_col, degree_col in ((a_col, "friends_a"), (b_col, "friends_b")):
            pairs = pairs.join(
                self.degrees.toDF(id_col, degree_col), id_col, "left"
            ).select(*pairs.columns, degree_col)
        return pairs.fillna(0, ["friends_a", "friends_b"])
