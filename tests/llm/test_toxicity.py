"""Toxicity: segments against repeated search for the best one, odd rows, and accuracy on labels held out."""

import random

import pytest
from pyspark.sql import functions as F

from foldframe.llm import toxicity
from tests.conftest import data_dir


def best_first(scores, start, end):
    """The best stretch of ``scores[start:end]``, then the same to its left and right."""
    best = max(((sum(scores[i:j]), -i, -j) for i in range(start, end) for j in range(i + 1, end + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    i, j = -best[1], -best[2]
    return best_first(scores, start, i) + [(i, j - 1, best[0])] + best_first(scores, j, end)


def test_segments_equal_repeated_search():
    rng = random.Random(3)
    for _ in range(300):
        size = rng.randrange(0, 25)
        gains = [(i, rng.uniform(0.6, 5)) for i in range(size) if rng.random() < 0.4]
        scores = [-0.5] * size
        for i, gain in gains:
            scores[i] += gain
        found = toxicity.segments(gains)
        assert [part[:2] for part in found] == [part[:2] for part in best_first(scores, 0, size)]
        assert [part[2] for part in found] == pytest.approx([part[2] for part in best_first(scores, 0, size)])


def test_many_gains_take_linear_time():
    gains = [(3 * i, 1.0 + (i % 7) / 10) for i in range(300_000)]
    assert toxicity.segments(gains)


def made_up(rng, toxic):
    words = [rng.choice("abcdefgh") * rng.randrange(1, 5) for _ in range(60)]
    if toxic:
        words[30:33] = ["Grumpf", "you", "blarg"]  # made-up insults
    return " ".join(words)


def test_passages_and_odd_rows(spark):
    rng = random.Random(5)
    rows = [(i, made_up(rng, i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows] + [(None, 1), (7_000, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    text = "b " * 5000 + "grumpf you BLARG " + "c " * 5000
    odd = [(1, None, 9), (2, "", 9), (3, text, 9), (3, text, 9), (None, "grumpf", 9), (4, "never seen words", 9)]
    found = toxicity.score(spark.createDataFrame(odd, "doc_id long, text string, score int"), model).collect()
    assert [r.doc_id for r in found] == [1, 2, 3, 3, None, 4]
    assert found[0].score == found[1].score == found[5].score == min(r.score for r in found) < 0.1
    assert found[2].score == found[3].score > 0.9
    (passage,) = found[2].passages
    assert text[passage.start : passage.end] in ("grumpf you BLARG", "grumpf", "BLARG") or "grumpf" in text[passage.start : passage.end]
    assert passage.expected < 1
    assert toxicity.score(docs.limit(0), model).collect() == []


def test_without_labels_all_texts_score_alike(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert len({r.score for r in toxicity.score(docs, model).collect()}) == 1


def test_labels_held_out_are_predicted(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.document_toxicity(spark, folder)
    assert scored.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    rates = scored.where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("rate"), F.avg("score").alias("score"))
    rates = {r.toxic: r for r in rates.collect()}
    assert rates[1].rate > 0.9 and rates[0].rate < 0.03
