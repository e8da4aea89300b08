"""Refresh a saved model's node covers and leaf values on new data without changing its splits."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import ArrayType

from cartcast.functions.metrics import sigmoid
from cartcast.models.ensemble import TreeEnsemble, get_leaves
from cartcast.models.scoring import model_column
from cartcast.runtime import create_small_dataframe
from cartcast.schemas import DOUBLE, LABEL, LONG, schema
from cartcast.sources.scratch import Scratch

_TREES_PER_STAGE = 10
_DESCENDANT_LEAVES_SCHEMA = schema(
    position=LONG, tree=LONG, node=LONG, old_cover=LONG, places=ArrayType(LONG)
)
_LEAF_VALUES_SCHEMA = schema(tree=LONG, node=LONG, num_rows=LONG, new_value=DOUBLE)


def recount_node_cover(model: TreeEnsemble, df: DataFrame) -> DataFrame:
    """Count the total and purchased rows that reach each node.

    Rows are counted only at the leaves; internal nodes sum the counts of their descendant leaves.
    """
    leaf_counts_df = (
        df.select(
            LABEL, posexplode(_leaf_indices_column(model)).alias("position", "place")
        )
        .groupBy("position", "place")
        .agg(count("*").alias("reached"), count_if(col(LABEL) == 1).alias("bought"))
    )
    return (
        create_small_dataframe(
            df.sparkSession, _iter_descendant_leaves(model), _DESCENDANT_LEAVES_SCHEMA
        )
        .withColumn("place", explode("places"))
        .join(leaf_counts_df, ["position", "place"], "left")
        .fillna(0, ["reached", "bought"])
        .groupBy("tree", "node", "old_cover")
        .agg(
            F.sum("reached").alias("new_cover"), F.sum("bought").alias("num_purchased")
        )
    )


def refresh_leaf_values(
    model: TreeEnsemble,
    df: DataFrame,
    learning_rate: float = 0.1,
    reg_lambda: float = 1.0,
) -> DataFrame:
    """Refit the leaf values on ``df`` and return each leaf's ``num_rows`` and ``new_value``.

    Each tree takes a Newton step on the residuals of the preceding trees, so it needs a
    separate aggregation, which yields one row per leaf.
    """
    probability = col("chance")
    newton_step = F.sum(col(LABEL) - probability) / (
        reg_lambda + F.sum(probability * (1 - probability))
    )
    leaf_agg = struct(
        count("*").alias("num_rows"), (learning_rate * newton_step).alias("new_value")
    )
    prediction_cols = ["place", LABEL, sigmoid(col("margin")).alias("chance")]
    empty_leaf_stats = {"num_rows": 0, "new_value": 0.0}

    df = df.hint("rebalance")
    margin = lit(0.0)
    refreshed_leaves = []
    with Scratch(df.sparkSession, "margins") as scratch:
        for tree_ids in batched(model.trees, _TREES_PER_STAGE):
            df = scratch.store(_stage(model.subset(tree_ids), df, margin), replacing=df)
            margin = col("margin")
            for position, tree_id in enumerate(tree_ids):
                leaf_index = col(f"place_{position}")
                predictions_df = df.select(
                    leaf_index.alias("place"), LABEL, margin.alias("margin")
                ).select(*prediction_cols)
                leaf_stats = {
                    index: stats.asDict()
                    for index, stats in predictions_df.groupBy("place")
                    .agg(leaf_agg)
                    .collect()
                }
                tree_leaves = [
                    {
                        "tree": tree_id,
                        "node": leaf,
                        **leaf_stats.get(index, empty_leaf_stats),
                    }
                    for index, leaf in enumerate(get_leaves(model.trees[tree_id]))
                ]
                margin += lit(np.array([leaf["new_value"] for leaf in tree_leaves]))[
                    leaf_index
                ]
                refreshed_leaves += tree_leaves
    return create_small_dataframe(
        df.sparkSession, refreshed_leaves, _LEAF_VALUES_SCHEMA
    )


def with_leaf_values(nodes_df: DataFrame, leaf_values_df: DataFrame) -> DataFrame:
    """Update a model's node table with the leaf values from :func:`refresh_leaf_values`."""
    joined_df = nodes_df.join(leaf_values_df, ["tree", "node"], "left")
    return joined_df.withColumn(
        "leaf_value", coalesce("new_value", "leaf_value")
    ).select(*nodes_df.columns)


def _stage(stage_model: TreeEnsemble, df: DataFrame, margin: Column) -> DataFrame:
    """Select the features, label, cumulative margin and one leaf index column per tree in ``stage_model``."""
    leaf_indices = _leaf_indices_column(stage_model)
    leaf_index_cols = [
        leaf_indices[position].alias(f"place_{position}")
        for position in range(len(stage_model.trees))
    ]
    return df.select(
        *stage_model.features, LABEL, margin.alias("margin"), *leaf_index_cols
    )


def _leaf_indices_column(model: TreeEnsemble) -> Column:
    return model_column(model, model.reached, "array<int>")


def _iter_descendant_leaves(model: TreeEnsemble) -> Iterator[dict]:
    for position, (tree_id, tree) in enumerate(model.trees.items()):
        index_by_leaf = {leaf: index for index, leaf in enumerate(get_leaves(tree))}
        for node_id in tree:
            leaf_indices = [index_by_leaf[leaf] for leaf in get_leaves(tree, node_id)]
            yield {
                "position": position,
                "tree": tree_id,
                "node": node_id,
                "old_cover": tree[node_id].cover,
                "places": leaf_indices,
            }
