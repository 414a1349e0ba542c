"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows, even long chains converge in few iterations, and high-degree nodes are
distributed across tasks. Each step is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    struct,
    when,
)

from shelfcast.llm.tables import with_group_aggregates
from shelfcast.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has the columns ``node`` and ``partner``. Self-loops are ignored.
    """
    node = col("node")
    partner = col("partner")
    min_neighbor = col("lowest")
    canonical_edge = (
        greatest(node, partner).alias("node"),
        least(node, partner).alias("partner"),
    )
    edges = materialize(
        input_edges.filter(node != partner).select(*canonical_edge).distinct()
    )
    while not _is_star_forest(edges):
        large_star = _with_min_neighbor(_symmetrize_edges(edges)).filter(partner > node)
        edges = materialize(
            large_star.select(partner, least(node, min_neighbor)).toDF(
                "node", "partner"
            )
        )
        source_node = when(partner == min_neighbor, node).otherwise(partner)
        small_star = (
            _with_min_neighbor(edges)
            .select(source_node, min_neighbor)
            .toDF("node", "partner")
        )
        edges = materialize(small_star.distinct())
    members = explode(array(node, partner)).alias("node")
    return edges.select(members, partner.alias("root")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("partner").alias("node"), col("node").alias("partner"))
    return edges.select(inline(array(struct("node", "partner"), reversed_edge)))


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, "node", "partner", F.min("partner").alias("lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one neighbor."""
    violates_star = (F.min("partner") < col("node")) & (count("*") > 1)
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(violates_star.alias("is_tangled"))
    )
    return nodes.filter("is_tangled").count() == 0
