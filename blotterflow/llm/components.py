"""Distributed union-find (connected components) using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotterflow.llm.workspace import Workspace


def union_find(
    edges: DataFrame, workspace: Workspace, forest: DataFrame | None = None
) -> DataFrame:
    """Union the integer nodes ``a`` and ``b`` of each edge, extending ``forest`` if given.

    Returns one (``node``, ``root``) row per non-root node, where ``root`` is the smallest node in
    its component. Each iteration hooks every root onto its smallest lower-numbered neighbour,
    compresses paths, and drops edges within a component. The number of roots with remaining edges
    at least halves every two iterations, and no task has to hold a whole component in memory.
    """
    forest = edges.limit(0).toDF("node", "root") if forest is None else forest
    n_edges, max_nodes = None, forest.count()
    while True:
        edges, n_edges = workspace.counted_table(
            _contract_edges(edges, forest), most_rows=n_edges
        )
        if not n_edges:
            return forest
        max_nodes += n_edges
        parents_df = edges.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("root")
        )
        forest = _compress_paths(
            workspace.table(forest.unionByName(parents_df), max_nodes),
            max_nodes,
            workspace,
        )


def with_root(
    df: DataFrame, forest: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the root of each node in ``node_col``."""
    roots_df = forest.select(
        F.col("node").alias(node_col), F.col("root").alias("found_root")
    )
    joined_df = df.join(roots_df, node_col, "left")
    return joined_df.withColumn(output_col, F.coalesce("found_root", node_col)).drop(
        "found_root"
    )


def _contract_edges(edges: DataFrame, forest: DataFrame) -> DataFrame:
    root_edges_df = with_root(with_root(edges, forest, "a", "a"), forest, "b", "b")
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return root_edges_df.where("a != b").select(*endpoints).distinct()


def _compress_paths(
    forest: DataFrame, max_nodes: int, workspace: Workspace
) -> DataFrame:
    """Point every node at its root by pointer jumping, dividing path lengths by three per step."""
    while True:
        ancestors_df = with_root(
            with_root(forest, forest, "root", "root"), forest, "root", "above"
        )
        ancestors_df, n_changed = workspace.counted_table(
            ancestors_df, F.col("above") != F.col("root"), max_nodes
        )
        forest = ancestors_df.select("node", F.col("above").alias("root"))
        if not n_changed:
            return forest
