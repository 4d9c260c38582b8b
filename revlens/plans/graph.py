"""Friendship-graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import acquaintances, approx, cores, graph_algorithms, influence
from revlens.operators import graph as ops
from revlens.sources import load_table


def _e(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "friendships")


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out- and in-degree of every node."""
    return ops.node_degrees(_e(spark, data_dir))


def mean_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean degree per direction."""
    return ops.mean_degree(_e(spark, data_dir))


def median_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median degree per direction."""
    return ops.median_degree(_e(spark, data_dir))


def median_degree_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The project's own median degree."""
    return ops.median_degree_legacy(_e(spark, data_dir))


def degree_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position range of each degree in the sorted degree sequence."""
    return ops.degree_positions(_e(spark, data_dir))


def degree_at_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest degree (position 0) per direction."""
    return ops.degree_at_position(_e(spark, data_dir), k=0)


def degree_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """All degrees per direction with their ascending positions."""
    return ops.degree_sequence(_e(spark, data_dir))


def top_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nodes with most outgoing edges."""
    return ops.top_out_degree(_e(spark, data_dir))


def top_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nodes with most incoming edges."""
    return ops.top_in_degree(_e(spark, data_dir))


def edge_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge, repeat, self-loop, reciprocity and node counts."""
    return ops.edge_quality_report(_e(spark, data_dir))


def mutual_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users listing each other."""
    return ops.mutual_friendships(_e(spark, data_dir))


def approx_median_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median degree per direction."""
    return approx.approx_median_degree(ops.node_degrees(_e(spark, data_dir)))


def friendship_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components, direction ignored."""
    return graph_algorithms.friendship_components(_e(spark, data_dir))


def friendship_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of users."""
    return graph_algorithms.friendship_pagerank(_e(spark, data_dir))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles per user, direction ignored."""
    return graph_algorithms.triangle_counts(_e(spark, data_dir))


def two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users reachable in one or two hops."""
    return graph_algorithms.two_hop_reach(_e(spark, data_dir))


def friends_shared_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses reviewed by both ends of each friendship edge."""
    return graph_algorithms.friends_shared_businesses(
        _e(spark, data_dir), load_table(spark, data_dir, "reviews")
    )


def reviewer_degree_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of review count and out-degree across reviewers."""
    return graph_algorithms.reviewer_degree_correlation(
        _e(spark, data_dir), load_table(spark, data_dir, "reviews")
    )


def word_of_mouth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reviewers of each business came after a friend had reviewed it."""
    return influence.word_of_mouth(load_table(spark, data_dir, "reviews"), _e(spark, data_dir))


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten people that each user may know, by the friends they have in common."""
    return acquaintances.friend_suggestions(_e(spark, data_dir))


def steps_to_popular_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friendship steps from each user to the nearest of the ten most listed ones."""
    return acquaintances.steps_to_popular_users(_e(spark, data_dir))


def friendship_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep in the tightly knit core of the graph each user is."""
    return cores.friendship_core_numbers(_e(spark, data_dir))
