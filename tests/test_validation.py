"""Ranks, folds, cut-off bands, reasons and information values against plain Python."""

import math
import random
import threading
import time

import numpy as np
import pytest
from foldframe.operators.frame import Frame
from foldframe.plans import explanations
from foldframe.plans.applicants import KEY, LABEL


def walk(node, features, value, parts):
    """Credit each split on the way of one row down a tree."""
    while node.numDescendants():
        split = node.split()
        left = features[split.featureIndex()] <= split.threshold()
        child = node.leftChild() if left else node.rightChild()
        parts[split.featureIndex()] += value * (child.prediction() - node.prediction())
        node = child


def plain_value(values, labels, flag):
    rows, groups = len(values), {}
    for v, bad in zip(values, labels):
        if v is not None:
            upto = sum(1 for w in values if w is not None and (w <= v or math.isclose(w, v, rel_tol=1e-12)))
            groups.setdefault(v if flag else -(-10 * upto // rows), []).append(bad)
    k, d, g = len(groups), sum(labels), rows - sum(labels)
    parts = [((sum(x) + 0.5) / (d + 0.5 * k), (len(x) - sum(x) + 0.5) / (g + 0.5 * k)) for x in groups.values()]
    return sum((p - q) * math.log(p / q) for p, q in parts)


def test_information_values(spark):
    rng = random.Random(8)
    rows = [(i, int(rng.random() < 0.2), rng.gauss(0, 1), rng.choice([0.1 + 0.2, 0.3, -0.0, 0.0, 5e8]), rng.random() < 0.5, 7, None) for i in range(203)]
    rows += [(999, None, 0.0, 0.0, True, 7, None)]
    table = spark.createDataFrame(rows, f"{KEY} long, {LABEL} long, a double, b double, c boolean, d long, e double")
    found = {r.feature: r.information_value for r in explanations.information_values(Frame.of(table.repartition(4), KEY)).collect()}
    columns, labels = list(zip(*rows[:-1])), [r[1] for r in rows[:-1]]
    wanted = {name: plain_value(columns[i], labels, name == "c") for i, name in enumerate("abcde", 2)}
    assert found == pytest.approx(wanted) and found["d"] == found["e"] == 0
