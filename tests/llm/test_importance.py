"""Importance resampling on made-up texts: held-out texts like the target are drawn first."""

import math
import random
from collections import Counter

import pytest
import xxhash

from foldframe.llm import importance


def made_up(rng, good, n):
    words = [f"{'good' if good else 'poor'}{i}" for i in range(60)] + [f"shared{i}" for i in range(60)]
    return " ".join(rng.choice(words) for _ in range(n))


def plain_weights(texts, wanted, buckets):
    """Weights worked out bucket by bucket, with Python's own integers."""

    def found(text):
        words = [xxhash.xxh64(w.encode(), seed=7).intdigest() for w in (text or "").lower().split()]
        pairs = [(a * 0x9E3779B97F4A7C15 + b) % 2**64 for a, b in zip(words, words[1:])]
        return Counter(h % buckets for h in [*words, *(p ^ (p >> 31) for p in pairs)])

    counts = {i: found(text) for i, text in texts.items()}
    every, target = sum(counts.values(), Counter()), sum((counts[i] for i in wanted), Counter())
    rows, chosen = sum(every.values()) + buckets, sum(target.values()) + buckets
    common = [(every[b] + 1) / rows for b in range(buckets)]
    like = [(target[b] + common[b] * buckets) / chosen for b in range(buckets)]
    ratios = [math.log(t / e) for t, e in zip(like, common)]
    mean = sum(t * r for t, r in zip(like, ratios))
    return {i: sum(n * (ratios[b] - mean) for b, n in c.items()) for i, c in counts.items()}


def test_weights_equal_a_plain_version(spark):
    rng = random.Random(11)
    texts = {i: made_up(rng, i % 3 == 0, rng.choice([1, 5, 40])) for i in range(60)}
    texts |= {100: None, 101: "", 102: " \n ", 103: "Good1 GOOD1 good1", 104: "é ß 漢字 good2"}
    wanted = [*range(0, 30, 3), 104]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    drawn = importance.resample(docs, spark.createDataFrame([(i,) for i in wanted], "doc_id long"), 1.0).collect()
    assert {r.doc_id: r.log_weight for r in drawn} == pytest.approx(plain_weights(texts, wanted, importance.BUCKETS), abs=1e-8)


def test_texts_like_the_target_are_drawn(spark):
    rng = random.Random(3)
    rows = [(i, made_up(rng, i % 2 == 0, rng.choice([30, 80, 3000 if i < 20 else 60])), 0.0) for i in range(1000)]
    rows += [(5000, None, 0.0), (5001, "", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, log_weight double").repartition(5)
    targets = spark.createDataFrame([(i,) for i in [*range(0, 400, 2), None]], "doc_id long")
    drawn = [r.doc_id for r in importance.resample(docs, targets, 0.5).collect()]
    again = [r.doc_id for r in importance.resample(docs.repartition(3), targets, 0.5).collect()]
    assert sorted(drawn) == sorted(again) and len(drawn) == 501
    held_out = range(400, 1000)
    assert len([i for i in drawn if i in held_out and i % 2 == 0]) >= 0.95 * 300


def test_noise_draws_in_proportion_without_a_target(spark):
    docs = spark.createDataFrame([(i, "same words here") for i in range(400)], "doc_id long, text string")
    drawn = {r.doc_id for r in importance.resample(docs, docs.select("doc_id").limit(0), 0.25).collect()}
    assert len(drawn) == 100 and 20 < len([i for i in drawn if i < 200]) < 80


def test_toxic_documents_do_not_raise_the_share(spark, tmp_path):
    spark.range(100).selectExpr("id as doc_id", "concat('text ', id) as text").write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.range(40).selectExpr("id as doc_id", "int(id < 30) as quality", "int(id < 10) as toxic")  # 20 good and clean
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert importance.good_documents(spark, str(tmp_path)).count() == 50


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(docs, docs.select("doc_id"), 0.5).collect() == []
