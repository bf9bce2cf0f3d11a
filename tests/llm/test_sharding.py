"""Byte-balanced shards: contiguous, gapless and within one row of equal."""

import random

from pyspark.sql import functions as F

from foldframe.llm.sharding import shard_by_bytes, text_bytes


def check(rows, shards):
    total, at = sum(r.size for r in rows), 0
    ordered = sorted(rows, key=lambda r: (r.shard, r.slot))
    assert [(r.doc_id is not None, r.doc_id) for r in ordered] == sorted((r.doc_id is not None, r.doc_id) for r in rows)
    for shard in range(shards):
        part = [r for r in ordered if r.shard == shard]
        assert [r.slot for r in part] == list(range(len(part)))
        for r in part:
            assert shard * total <= shards * (at + r.size / 2) <= (shard + 1) * total
            at += r.size


def test_shards_are_equal_contiguous_runs(spark):
    rng = random.Random(1)
    # Made-up rows: a third share one id, some texts are null, empty, non-ASCII or very long.
    rows = [(7 if i % 3 == 0 else i, rng.choice([None, "", "é" * rng.randint(1, 50), "x" * rng.randint(1, 900)]), i) for i in range(900)]
    rows.append((None, "no id", -1))
    rows.append((450, "long " * 4000, -2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot long").repartition(5)
    got = shard_by_bytes(docs, [F.col("doc_id")], text_bytes(), 6).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == sorted((str(i), str(t)) for i, t, _ in rows)
    assert all(r.size == len((r.text or "").encode()) + 8 for r in got)
    check(got, 6)


def test_few_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    check(shard_by_bytes(docs, [F.col("doc_id")], text_bytes(), 24).collect(), 24)
    assert shard_by_bytes(docs.limit(0), [F.col("doc_id")], text_bytes(), 24).collect() == []


def test_columns_named_like_inner_ones_stay(spark):
    docs = spark.createDataFrame([(i, "x" * i, i, -i, 0, 5) for i in range(50)], "doc_id long, text string, at long, tie long, run_part int, order int")
    rows = shard_by_bytes(docs, [F.col("doc_id")], text_bytes(), shards=3).collect()
    assert sorted((r.doc_id, r.at, r.tie, r.run_part, r.order) for r in rows) == [(i, i, -i, 0, 5) for i in range(50)]
