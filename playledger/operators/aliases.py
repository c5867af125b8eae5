"""Group accounts that are transitively linked by vanity names transferred between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.ordering import with_group_minimum
from playledger.scratch import materialize


def group_aliases(resolved: DataFrame) -> DataFrame:
    """Return each account with a vanity name, with its group's minimum account id and size."""
    name_account_pairs = materialize(
        resolved.select("vanity_name", "account_id").dropna().distinct()
    )
    # Represent each name by its minimum account id, so only shared names produce edges.
    with_min_account = with_group_minimum(
        name_account_pairs, "vanity_name", "account_id", "first_holder"
    )
    components = connected_components(
        with_min_account.select("account_id", "first_holder")
    )

    min_account_by_name = name_account_pairs.groupBy("vanity_name").agg(
        F.min("account_id").alias("account_id")
    )
    accounts = (
        name_account_pairs.select("account_id")
        .unionByName(min_account_by_name, allowMissingColumns=True)
        .groupBy("account_id")
        .agg(F.count("vanity_name").alias("names"))
        .join(components.toDF("account_id", "root"), "account_id", "left")
        .select(
            "account_id", F.coalesce("root", "account_id").alias("group_id"), "names"
        )
    )
    # Materialize the sizes so the join reads a plain input and Spark can split a skewed group.
    group_sizes = materialize(
        accounts.groupBy("group_id").agg(
            F.count("*").alias("group_accounts"), F.sum("names").alias("group_names")
        )
    )
    return accounts.join(group_sizes, "group_id").select(
        "account_id", *group_sizes.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in an undirected two-column edge list to its component's minimum, `root`.

    Root nodes have no output row of their own. Uses the large-star and small-star steps of Kiveris
    et al. ("Connected Components in MapReduce and Beyond", 2014), which roughly halve path lengths
    in each iteration and never increase the edge count.
    """
    edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger `node` to the smaller `other`, drop self-loops and deduplicate."""
    endpoint_columns = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("other"),
    )
    return oriented_edges.filter(F.col("node") != F.col("other")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_neighbour = with_group_minimum(
        _symmetrize_edges(edges), "node", "other", "lowest"
    )
    return with_min_neighbour.filter(F.col("other") > F.col("node")).select(
        F.col("other").alias("node"), F.least("node", "lowest").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min_neighbour = with_group_minimum(edges, "node", "other", "lowest")
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return _canonicalize_edges(
        with_min_neighbour.select(source_node.alias("moved"), "lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(F.count("*").alias("edges"), F.min("other").alias("lowest"))
    return degrees.filter(
        (F.col("edges") > 1) & (F.col("lowest") < F.col("node"))
    ).isEmpty()
