"""Graph algorithms built from joins and aggregations, with a logarithmic number of iterations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from dialtide.operators.joins import lookup_join
from dialtide.session import materialize, scratch_tables


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the first of the node and its neighbours in seeded hash order.

    Seed 0 uses the natural order, which resolves cliques and stars centred on their minimum node in
    a single iteration.
    """

    def sort_key(node: Column) -> Column:
        return xxhash64(lit(seed), node) if seed else node

    a, b = col("a"), col("b")
    min_endpoint = when(sort_key(a) <= sort_key(b), a).otherwise(b)
    return (
        edges.select(
            explode(array(a, b)).alias("node"), min_endpoint.alias("component")
        )
        .groupBy("node")
        .agg(min_by("component", sort_key(col("component"))).alias("component"))
    )


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    labels = components.select(
        col("node").alias(column), col("component").alias("_label")
    )
    return (
        lookup_join(df, labels, column)
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every non-isolated ``node`` with a representative node of its ``component``.

    ``edges`` has the columns ``a`` and ``b``. In each iteration, every node picks a pseudo-random
    leader in its neighbourhood and merges into that leader's leader. This contracts any graph by a
    constant factor on average, regardless of its diameter (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Adjacency lists are never collected, so a
    high-degree node costs no more than its edges.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        leader_mappings: list[DataFrame] = []
        edges = checkpoint(_normalise_edges(edges))
        while not edges.isEmpty():
            local_leaders = _select_leaders(edges, seed=len(leader_mappings))
            leaders = checkpoint(relabel(local_leaders, "component", local_leaders))
            leader_mappings.append(leaders)
            edges = checkpoint(
                _normalise_edges(relabel(relabel(edges, "a", leaders), "b", leaders))
            )

        components = edges.toDF("node", "component")
        for leaders in reversed(leader_mappings):
            components = relabel(leaders, "component", components)
        return materialize(components.select("node", "component"))


def _jump_pointers(paths: DataFrame) -> DataFrame:
    """Extend each path that has not reached a root to the end of its ancestor's path."""
    ancestor_paths = paths.select(
        col("id").alias("root_id"),
        struct("root_id", "depth", "arrived").alias("onward"),
    )
    extended_paths = lookup_join(
        paths.filter(~col("arrived")), ancestor_paths, "root_id"
    ).select(
        "id",
        coalesce("onward.root_id", "root_id").alias("root_id"),
        (col("depth") + coalesce("onward.depth", lit(0))).alias("depth"),
        coalesce("onward.arrived", lit(True)).alias("arrived"),
    )
    return paths.filter("arrived").unionByName(extended_paths)


def trace_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root_id`` and ``depth`` of each ``id`` that has a ``parent_id`` in a forest.

    Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    paths = edges.select(
        "id",
        col("parent_id").alias("root_id"),
        lit(1).cast("long").alias("depth"),
        lit(False).alias("arrived"),
    )
    with scratch_tables(edges.sparkSession) as checkpoint:
        while not paths.filter(~col("arrived")).isEmpty():
            paths = checkpoint(_jump_pointers(paths))
        return materialize(paths.drop("arrived"))
