"""Train a random forest with Spark ML and compile it to a single SQL expression for inference."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from airstrata.workspace import new_run_dir

#: A leaf's fraction of positive examples, or a split (feature, threshold, left, right). Values <= threshold go left.
type Tree = float | tuple[str, float, Tree, Tree]


@dataclass(frozen=True)
class Forest:
    """A random forest whose trees are JSON-serializable."""

    trees: tuple[Tree, ...]

    def probability_sql(self, features_col: str) -> str:
        """Build a SQL expression that averages the tree predictions for the struct column ``features_col``."""

        def tree_to_sql(tree: Tree) -> str:
            if isinstance(tree, float):
                return f"{tree!r}D"
            feature, threshold, left, right = tree
            return f"if({features_col}.{feature} <= {threshold!r}D, {tree_to_sql(left)}, {tree_to_sql(right)})"

        return f"({' + '.join(map(tree_to_sql, self.trees))}) / {len(self.trees)}"


def fit_forest(
    training_df: DataFrame,
    feature_cols: Sequence[str],
    num_trees: int,
    max_depth: int,
    seed: int,
) -> Forest:
    """Train a random forest to predict ``label`` (0 or 1) from the numeric columns ``feature_cols``."""
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(training_df)
    model = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=3, seed=seed
    ).fit(assembled_df)
    # Saving the model is the only way to access its tree nodes through the public API.
    path = new_run_dir(training_df.sparkSession, "forest")
    model.save(path)
    nodes_df = training_df.sparkSession.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.*"
    )
    nodes = {(node.treeID, node.id): node for node in nodes_df.collect()}

    def build_tree(tree_id: int, node_id: int) -> Tree:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return round(
                sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1.0), 4
            )
        feature, (threshold,) = (
            feature_cols[node.split.featureIndex],
            node.split.leftCategoriesOrThreshold,
        )
        return (
            feature,
            threshold,
            build_tree(tree_id, node.leftChild),
            build_tree(tree_id, node.rightChild),
        )

    return Forest(tuple(build_tree(tree_id, 0) for tree_id in range(num_trees)))
