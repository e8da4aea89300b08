"""Connected components by repeated hooking and shortcutting (based on Liu and Tarjan, 2019)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from cartcast.operators.skew import salted_join
from cartcast.sources.scratch import Scratch


def find_connected_components(input_edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` in the edge list to its ``root``, the smallest node in its component.

    ``input_edges_df`` has two columns of numeric node IDs. In each iteration, a node takes its smallest neighbour
    as its parent. That edge is redirected to the grandparent, and every other edge to the parents of its endpoints,
    until each component is a star graph. The centre of a large star is a hot key, so the joins are salted.
    """
    edges_df = scratch.store(
        _edges(input_edges_df, *map(col, input_edges_df.columns), lit(True))
    )
    while not edges_df.where("moved").isEmpty():
        with Scratch(input_edges_df.sparkSession, "parents") as iteration_scratch:
            parents_df = iteration_scratch.store(
                edges_df.groupBy("high").agg(F.min("low").alias("parent"))
            )
            joined_df = salted_join(
                edges_df, parents_df.toDF("low", "low_parent"), ["low"]
            )
            joined_df = salted_join(
                iteration_scratch.store(joined_df), parents_df, ["high"]
            )
            is_parent_edge = col("low") == col("parent")
            src = when(is_parent_edge, col("high")).otherwise(col("parent"))
            changed = ~is_parent_edge | col("low_parent").isNotNull()
            edges_df = scratch.store(
                _edges(joined_df, src, coalesce("low_parent", "low"), changed),
                replacing=edges_df,
            )
    return edges_df.select(col("high").alias("node"), col("low").alias("root"))


def _edges(df: DataFrame, src: Column, dst: Column, changed: Column) -> DataFrame:
    endpoints = [greatest(src, dst).alias("high"), least(src, dst).alias("low")]
    return df.where(src != dst).groupBy(*endpoints).agg(bool_or(changed).alias("moved"))
