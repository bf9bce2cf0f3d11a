"""Why a boosted-tree model gives a row its score: each feature's part in the log-odds.

On a row's way through a tree, every split changes the mean prediction of the training rows that came
so far. The change is credited to the split's feature. Over all trees the credits and the mean
prediction at the roots add up to the row's log-odds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from foldframe.session import work_path

#: Log-odds per unit of the ensemble's margin.
MARGIN_SCALE = 2.0
#: Rows whose parts are worked out together.
BATCH_ROWS = 1000


def tree_nodes(spark: SparkSession, model: GBTClassificationModel) -> dict[str, np.ndarray]:
    """All nodes of the ensemble as columns; children are row numbers, -1 at a leaf."""
    path = work_path(spark, "trees", unique=True)
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID AS tree", "nodeData.id", "nodeData.prediction", "nodeData.leftChild AS left", "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS feature", "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold", "nodeData.split.numCategories AS categories",
    ).toPandas().sort_values(["tree", "id"], ignore_index=True)
    if (nodes.categories > 0).any():
        raise ValueError("only splits of numbers can be explained")
    first = nodes.groupby("tree").id.transform("size").groupby(nodes.tree).first().cumsum().shift(fill_value=0)
    offset = nodes.tree.map(first)
    leaf = nodes.left < 0
    weight = np.array(model.treeWeights)[nodes.tree]
    return {
        "roots": first.to_numpy(), "value": (nodes.prediction * weight * MARGIN_SCALE).to_numpy(),
        "left": np.where(leaf, -1, nodes.left + offset), "right": np.where(leaf, -1, nodes.right + offset),
        "feature": nodes.feature.to_numpy(), "threshold": nodes.threshold.fillna(0.0).to_numpy(),
    }


def contributions(features: np.ndarray, nodes: dict[str, np.ndarray]) -> np.ndarray:
    """Each feature's part in each row's log-odds, for all rows at once, one level of a tree at a time."""
    out = np.zeros_like(features)
    for root in nodes["roots"]:
        rows, at = np.arange(len(features)), np.full(len(features), root)
        while True:
            inner = nodes["left"][at] >= 0
            rows, at = rows[inner], at[inner]
            if not len(rows):
                break
            feature = nodes["feature"][at]
            child = np.where(features[rows, feature] <= nodes["threshold"][at], nodes["left"][at], nodes["right"][at])
            out[rows, feature] += nodes["value"][child] - nodes["value"][at]
            at = child
    return out


REASONS = "SK_ID_CURR long, rank long, feature string, contribution double, other_features double, base double, probability double"


def top_reasons(scored: DataFrame, model: GBTClassificationModel, names: list[str], key: str, most: int = 5) -> DataFrame:
    """Up to ``most`` features that raised each row's log-odds most, the largest first.

    ``scored`` has ``key``, ``features`` and ``probability``. Equal parts go by the feature's name. A
    row whose log-odds no feature raised has no line.
    """
    nodes, by_name = tree_nodes(scored.sparkSession, model), np.argsort(np.array(names, object), kind="stable")
    base, sorted_names = float(nodes["value"][nodes["roots"]].sum()), [names[i] for i in by_name]

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (batch.slice(start, BATCH_ROWS) for batch in batches for start in range(0, len(batch), BATCH_ROWS)):
            features = rows["features"].flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
            parts = contributions(features, nodes)[:, by_name]
            best = np.argsort(-parts, axis=1, kind="stable")[:, :most]
            value = np.take_along_axis(parts, best, axis=1)
            listed = value > 0
            others = parts.sum(axis=1) - np.where(listed, value, 0).sum(axis=1)
            row, rank = np.nonzero(listed)
            yield pa.RecordBatch.from_arrays([
                rows["key"].take(pa.array(row)), pa.array(rank + 1), pa.array([sorted_names[i] for i in best[listed]], pa.string()), pa.array(value[listed]),
                pa.array(others[row]), pa.array(np.full(len(row), base)), rows["probability"].take(pa.array(row)),
            ], ["SK_ID_CURR", "rank", "feature", "contribution", "other_features", "base", "probability"])

    rows = scored.selectExpr(f"`{key}` AS key", "features", "probability").withColumn("features", vector_to_array("features"))
    return rows.mapInArrow(explain, REASONS).withColumnRenamed("SK_ID_CURR", key)
