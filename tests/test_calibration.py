"""Calibrated default rates and their fit per group, against plain Python."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from foldframe.plans import calibration
from foldframe.plans.applicants import KEY, LABEL


def rising(rows):
    """Least squares among rising functions: neighbours out of order are merged."""
    blocks = []
    for p in sorted({p for p, _ in rows}):
        labels = [y for q, y in rows if q == p]
        blocks.append([[p], sum(labels), len(labels)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            points, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + points, blocks[-1][1] + total, blocks[-1][2] + n]
    return {p: total / n for points, total, n in blocks for p in points}


def test_rates_are_the_best_rising_function(spark, tmp_path):
    rng = random.Random(6)
    rows = [(p, int(rng.random() < p * p)) for p in (rng.randrange(60) / 100 + 0.1 for _ in range(500))]
    table = spark.createDataFrame(rows, f"probability double, {LABEL} long").repartition(5)
    model = calibration.fit_calibration(table, str(tmp_path / "calibration"))
    asked = spark.createDataFrame([(i / 400,) for i in range(401)], "probability double")
    wanted = rising(rows)
    found = {r.probability: r.default_rate for r in calibration.calibrated(model, table.select("probability").unionAll(asked)).collect()}
    known = sorted(wanted)
    for p, rate in found.items():
        assert rate == pytest.approx(np.interp(p, known, [wanted[k] for k in known]), abs=1e-9)
    assert sum(found[p] for p, _ in rows) == pytest.approx(sum(y for _, y in rows))


def test_groups(spark):
    rng = random.Random(7)
    # Made-up levels that differ only in case, blanks or accents.
    rows = [(i, rng.choice(["a", "A", "a ", "é", "é", None]), "all", rng.randrange(9) / 9, int(rng.random() < 0.3)) for i in range(300)]
    rows.append((300, "alone", "all", 0.5, 1))
    table = spark.createDataFrame(rows, f"{KEY} long, kind string, same string, probability double, {LABEL} long").repartition(4)
    rates = table.select(KEY, LABEL, "probability", (F.col("probability") / 2).alias("default_rate"))
    found = {(r.column_name, r.level): r for r in calibration.quality_by_group(table.select(KEY, "kind", "same"), rates).collect()}
    assert set(found) == {("kind", r[1]) for r in rows} | {("same", "all")}
    for (name, level), r in found.items():
        group = [x for x in rows if x[1 if name == "kind" else 2] == level]
        bad, good = [x[3] for x in group if x[4]], [x[3] for x in group if not x[4]]
        assert (r.applicants, r.defaults) == (len(group), len(bad)) and r.expected_defaults == pytest.approx(sum(x[3] / 2 for x in group))
        wins = sum((b > g) + (b == g) / 2 for b in bad for g in good)
        assert r.roc_auc == (pytest.approx(wins / (len(bad) * len(good))) if bad and good else None)
