"""Finding toxic passages by maximum-scoring segments, and scoring texts by how unlikely those are in clean text.

Labelled texts give each word a log-odds of standing in toxic rather than other text, with Dirichlet
priors. A linear scan finds every segment whose log-odds add up to more than those of any part or
extension. Clean labelled texts tell how often a score is exceeded by chance per word of text; this
tail makes scores of texts of any length comparable.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldframe.llm.tables import saved

#: Labelled rows that the model learns from, at most: half for the words, half for the tail and the curve.
TRAIN_ROWS = 20_000
#: Letters that a word's stem has. A word that training lacks counts as its stem does.
STEM = 4
#: Texts that the prior of a word's log-odds is worth.
PRIOR = 10.0
#: What a word adds to the log-odds of a segment at least has to pay for its own length.
WORD_COST = 0.5
#: Score from which a text is called toxic.
THRESHOLD = 0.3
WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    """Gains of words and stems, the tail of segment scores in clean text, and the curve to a probability."""

    words: dict[str, float]
    stems: dict[str, float]
    #: Segments per word of clean text, and how fast their number falls with the score.
    rate: float
    decay: float
    #: Log-odds of a text without evidence, and what each unit of evidence adds.
    base: float
    slope: float

    def gain(self, word: str) -> float:
        found = self.words.get(word)
        return self.stems.get(word[:STEM], 0.0) if found is None else found

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.base + self.slope * np.log1p(evidence), -30, 30)))


def segments(gains: list[tuple[int, float]], cost: float = WORD_COST) -> list[tuple[int, int, float]]:
    """All maximal segments as (first word, last word, score), in time linear in the number of gains.

    ``gains`` has the place and gain of the words that have one; every word costs ``cost``. A segment
    is maximal if no part of it scores more and no longer segment with that property contains it.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, nearest lower start
    total = 0.0
    for place, gain in gains:
        if gain <= cost:
            total += gain
            continue
        first, before = place, total - cost * place
        total += gain
        after = total - cost * (place + 1)
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= after:
                found.append((first, place, before, after, lower))
                break
            first, _, before, _, next_lower = found[lower]
            del found[lower:]
            lower = next_lower
    return [(first, last, after - before) for first, last, before, after, _ in found]


def scan(text: str | None, model: ToxicityModel) -> tuple[int, list[tuple[int, int, float]]]:
    """Number of words of a text, and its segments."""
    words, stems, gains = model.words, model.stems, []
    found = WORD.findall((text or "").lower())
    for place, word in enumerate(found):
        gain = words.get(word)
        if gain is None:
            gain = stems.get(word[:STEM])
        if gain:
            gains.append((place, gain))
    return len(found), segments(gains) if gains else []


def significant(size: int, parts: list[tuple[int, int, float]], model: ToxicityModel) -> list[tuple[int, int, float, float]]:
    """Segments of which clean text of ``size`` words has fewer than one by chance, with that number."""
    expected = [model.rate * size * exp(-model.decay * score) for *_, score in parts]
    return [(*part, times) for part, times in zip(parts, expected) if times < 1]


def evidence(parts: list[tuple[int, int, float, float]]) -> float:
    return -sum(log(max(times, 1e-300)) for *_, times in parts)


def log_odds(toxic: np.ndarray, other: np.ndarray, share: float, prior: np.ndarray | float) -> np.ndarray:
    """Log-odds of toxic text given a word, less those of any word; ``prior`` is the expected toxic share."""
    odds = (toxic + PRIOR * prior) / (other + PRIOR * (1 - prior))
    return np.log(odds) - log(share / (1 - share))


def word_counts(texts: DataFrame) -> DataFrame:
    """In how many different toxic and other texts each word stands.

    Texts count as one if the smallest hash of their word pairs is the same, as it mostly is in near
    copies. So the words of a text copied many times count about once.
    """

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for rows in batches:
            for text, toxic in zip(rows["text"], rows["toxic"]):
                found = WORD.findall((text.as_py() or "").lower())
                if words := sorted(set(found)):
                    copy = min(xxh64_intdigest(f"{a} {b}") for a, b in zip(["", *found], found)) >> 1
                    columns = [pa.array(words), pa.repeat(pa.scalar(copy, pa.int64()), len(words)), pa.repeat(toxic, len(words))]
                    yield pa.RecordBatch.from_arrays(columns, ["word", "copy", "toxic"])

    rows = texts.select("text", "toxic").mapInArrow(different, "word string, copy long, toxic boolean")
    once = rows.groupBy("word", "copy").agg(F.bool_or("toxic").alias("in_toxic"), F.bool_or(~F.col("toxic")).alias("in_other"))
    return once.groupBy("word").agg(F.count_if("in_toxic").alias("toxic"), F.count_if("in_other").alias("other"))


def learn_words(texts: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Gains of words and stems that speak for toxic text; words that don't but whose stem does have 0."""
    counts = saved(word_counts(texts).withColumn("stem", F.substring("word", 1, STEM)), "word_counts")
    toxic, other = counts.agg(F.sum("toxic"), F.sum("other")).first()
    if not toxic or not other:
        return {}, {}
    share = toxic / (toxic + other)
    sums = counts.groupBy("stem").agg(F.sum("toxic").alias("stem_toxic"), F.sum("other").alias("stem_other"))
    # Only words that occur in toxic texts, or whose stem stands out, can matter: bounded by the training rows.
    stems = sums.where(F.col("stem_toxic") > 0).toPandas()
    stem_gain = log_odds(stems.stem_toxic.to_numpy(), stems.stem_other.to_numpy(), share, share)
    telling = {stem: float(gain) for stem, gain in zip(stems.stem, stem_gain) if gain > WORD_COST}
    words = counts.join(sums, "stem").where((F.col("toxic") > 0) | (F.col("stem_toxic") * (1 - share) > F.col("stem_other") * share)).toPandas()
    prior = (words.stem_toxic + PRIOR * share) / (words.stem_toxic + words.stem_other + PRIOR)
    gains = log_odds(words.toxic.to_numpy(), words.other.to_numpy(), share, prior.to_numpy())
    known = {word: float(gain) if gain > WORD_COST else 0.0 for word, stem, gain in zip(words.word, words.stem, gains) if gain > WORD_COST or stem in telling}
    return known, telling


def fit_curve(x: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Base and slope of a logistic curve through ``log1p(x)``, slightly held back so that it stays finite."""
    rows = np.column_stack([np.ones_like(x), np.log1p(x)])
    at, hold = np.array([-2.0, 1.0]), np.diag([0.01, 0.1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + hold, rows.T @ (p - toxic) + hold @ at)
        at = at - np.clip(step, -2, 2)
    return float(at[0]), float(max(at[1], 0.0))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", train_rows: int = TRAIN_ROWS, seed: int = 1) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id`` and ``toxic``, 0 or 1) of at most ``train_rows`` documents, drawn by a seeded hash.

    One half gives the words, the other the tail and the curve. Labels that are null or have no
    document are left out. Without toxic or without other texts, all texts score the same.
    """
    order = F.xxhash64(F.lit(seed), "label_id")
    chosen = labels.select(F.col("doc_id").alias("label_id"), (F.col("toxic") == 1).alias("toxic")).dropna().orderBy(order, "toxic").limit(train_rows)
    chosen = saved(chosen.withColumn("for_words", F.pmod(order, F.lit(2)) == 0), "toxic_labels")
    texts = docs.select(F.col(id_col).alias("label_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "label_id")  # bounded by train_rows
    texts = saved(texts, "toxic_texts")
    words, stems = learn_words(texts.where("for_words"))
    model = ToxicityModel(words, stems, 0.0, 1.0, 0.0, 0.0)

    def scan_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [scan(text.as_py(), model) for text in rows["text"]]
            yield pa.RecordBatch.from_arrays([rows["toxic"], pa.array([n for n, _ in found], pa.int64()), pa.array([[s for *_, s in parts] for _, parts in found], pa.list_(pa.float64()))], ["toxic", "words", "scores"])

    found = texts.where("NOT for_words").select("text", "toxic").mapInArrow(scan_all, "toxic boolean, words long, scores array<double>").toPandas()
    return calibrate(model, found.toxic.to_numpy(bool), found.words.to_numpy(), list(found.scores))


def calibrate(model: ToxicityModel, toxic: np.ndarray, sizes: np.ndarray, scores: list[np.ndarray]) -> ToxicityModel:
    """The model with the tail of segment scores in clean texts and the curve fitted to ``toxic``.

    Scores in clean text fall off exponentially. The median, not the mean, tells how fast, since a few
    texts are labelled clean by mistake.
    """
    clean = np.concatenate([np.zeros(0), *[s for s, bad in zip(scores, toxic) if not bad]])
    rate = (len(clean) + 1) / (sizes[~toxic].sum() + 1)
    decay = log(2) / max(float(np.median(clean)), 0.1) if len(clean) else 1.0
    model = ToxicityModel(model.words, model.stems, rate, decay, 0.0, 0.0)
    x = np.array([evidence(significant(n, [(0, 0, s) for s in found], model)) for n, found in zip(sizes, scores)])
    base, slope = fit_curve(x, toxic.astype(float)) if len(x) else (-30.0, 0.0)
    return ToxicityModel(model.words, model.stems, rate, decay, base, slope)


PASSAGES = "array<struct<start: int, end: int, score: double, expected: double>>"


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (probability of being toxic) and ``passages`` of every row.

    A passage has its place in the text (characters, end exclusive), its score, and how many such
    segments clean text of that length has by chance. Null and empty texts have none and the lowest
    score. Repeated rows are scored alike; other columns are ignored; an empty table gives an empty
    result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("expected", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows in batches:
            amounts, passages = [], []
            for text in rows["text"]:  # one text at a time leaves Arrow's memory
                text = text.as_py() or ""
                parts = significant(*scan(text, model), model)
                places = [m.span() for m in WORD.finditer(text)] if parts else []
                # Lower case can split a word in rare scripts; places then end with the text's last word.
                passages.append([(places[min(a, len(places) - 1)][0], places[min(b, len(places) - 1)][1], s, times) for a, b, s, times in parts])
                amounts.append(evidence(parts))
            scores = model.probability(np.array(amounts, float))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(scores), pa.array(passages, kind)], ["doc_id", "score", "passages"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id long, score double, passages {PASSAGES}")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from ``labels`` of which a quarter is held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), F.size("passages").alias("n_passages")
    )
