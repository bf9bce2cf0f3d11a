"""Aligning two tokenizers over the same texts, and counting which of their ids belong together.

Both tokenizers cut the same bytes. The cumulative byte ends of each are keys of a dictionary to the
token's index; ends that both have in common cut the two id lists into groups. Inside a group, tokens
whose bytes overlap are linked.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldframe.llm.packing import PATTERN
from foldframe.llm.tables import saved

#: Distinct linked pairs of documents (and the documents themselves) that are looked up together.
CHUNK_PAIRS = 1_000_000
#: Documents that a task hands over together, and their distinct pairs.
BATCH_DOCUMENTS, BATCH_PAIRS = 500, 200_000
#: Bits of a pair that hold the second tokenizer's id.
ID_BITS = 32

ALIGNED = pa.schema(
    [("chunk", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64())]
    + [("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))]
)
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Tokenizer:
    """Encodes a text and knows the bytes of each id."""

    def __init__(self, encode, pieces: list[bytes]):
        self.encode, self.pieces = encode, pieces
        self.sizes = [len(p) for p in pieces]


@cache
def tokenizers(tokenizer_dir: str) -> tuple[Tokenizer, Tokenizer]:
    """The byte-level BPE of 50,257 ids, fed a blank and the text, and the piece BPE of 32,000, which adds the blank itself.

    Strings of special tokens are plain text. The quick byte-level library gives up on a million
    blanks in a row; such texts take the slower one.
    """
    import base64

    import sentencepiece
    import tiktoken
    from tokenizers import Tokenizer as Slow

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as ranks:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks)}
    quick = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})

    def encode(text: str) -> list[int]:
        try:
            return quick.encode_ordinary(" " + text)
        except ValueError:
            slow = Slow.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
            slow.encode_special_tokens = True
            return slow.encode(" " + text, add_special_tokens=False).ids

    parts = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    pieces = [
        bytes([int(parts.id_to_piece(i)[3:-1], 16)]) if parts.is_byte(i) else parts.id_to_piece(i).replace("▁", " ").encode()
        for i in range(parts.vocab_size())
    ]
    return Tokenizer(encode, sorted(merges, key=merges.get)), Tokenizer(parts.encode, pieces)


class PairNames(dict):
    """Ids of a pair as text, remembered for the pairs met last."""

    def __missing__(self, pair: int) -> str:
        if len(self) >= CHUNK_PAIRS:
            self.clear()
        self[pair] = name = f"{pair >> ID_BITS}|{pair & (1 << ID_BITS) - 1}"
        return name


def shared_ends(a: list[int], b: list[int], a_sizes: list[int], b_sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """After how many ids of ``a`` and of ``b`` both have come to the same byte, for all such bytes."""
    a_ends = dict(zip(accumulate(map(a_sizes.__getitem__, a)), range(1, len(a) + 1)))
    b_ends = dict(zip(accumulate(map(b_sizes.__getitem__, b)), range(1, len(b) + 1)))
    shared = sorted(a_ends.keys() & b_ends.keys())
    return np.array([a_ends[end] for end in shared]), np.array([b_ends[end] for end in shared])


def overlaps(a: list[int], b: list[int], a_sizes: list[int], b_sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Ids of one group whose bytes overlap, pair by pair."""
    i = k = 0
    a_end, b_end = a_sizes[a[0]], b_sizes[b[0]]
    while True:
        yield a[i], b[k]
        if a_end == b_end:  # only the end of the group is shared
            return
        if a_end < b_end:
            i += 1
            a_end += a_sizes[a[i]]
        else:
            k += 1
            b_end += b_sizes[b[k]]


def align(text: str | None, first: Tokenizer, second: Tokenizer, names: PairNames) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
    """Tokens of both kinds, groups, links, the groups' digest, the linked pairs of ids and how often each is linked.

    A text that is null or empty, or that one of the tokenizers does not give back byte for byte, has
    no tokens.
    """
    a, b = (first.encode(text), second.encode(text)) if text else ([], [])
    whole = (" " + text).encode() if text else b""
    if not text or b"".join(map(first.pieces.__getitem__, a)) != whole or b"".join(map(second.pieces.__getitem__, b)) != whole:
        return 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
    a_stops, b_stops = shared_ends(a, b, first.sizes, second.sizes)
    a_starts, b_starts = np.append(0, a_stops[:-1]), np.append(0, b_stops[:-1])
    heads = np.array(a, np.int64)[a_starts] << ID_BITS | np.array(b, np.int64)[b_starts]
    lines, links = list(map(names.__getitem__, heads.tolist())), []
    longer = np.flatnonzero((a_stops - a_starts > 1) | (b_stops - b_starts > 1))
    slices = (column[longer].tolist() for column in (a_starts, a_stops, b_starts, b_stops))
    for place, i, j, k, l in zip(longer.tolist(), *slices):
        ours, theirs = a[i:j], b[k:l]
        if l - k == 1:  # heads has the first link of each group
            links += [x << ID_BITS | theirs[0] for x in ours[1:]]
        elif j - i == 1:
            links += [ours[0] << ID_BITS | y for y in theirs[1:]]
        else:
            links += [x << ID_BITS | y for x, y in overlaps(ours, theirs, first.sizes, second.sizes)][1:]
        lines[place] = ",".join(map(str, ours)) + "|" + ",".join(map(str, theirs))
    pairs, times = np.unique(np.append(heads, np.array(links, np.int64)), return_counts=True)
    return len(a), len(b), len(lines), len(heads) + len(links), sha256(";".join(lines).encode()).hexdigest(), pairs, times


def aligned(docs: DataFrame, tokenizer_dir: str, chunk_pairs: int = CHUNK_PAIRS) -> DataFrame:
    """Documents with their counts and linked pairs, and a row per chunk of documents with ``n_a`` null.

    A chunk's row says in how many of its documents each pair is linked, so that only one row per
    chunk and pair travels to be counted, however common a pair is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first, second = tokenizers(tokenizer_dir)
        chunk, seen, size, held, pending, names = TaskContext.get().partitionId() << ID_BITS, [], 0, [], 0, PairNames()

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*held), ALIGNED)], schema=ALIGNED)

        def close() -> None:
            held.append((chunk, *[None] * 6, *np.unique(np.concatenate(seen), return_counts=True)))

        for rows in batches:
            for doc_id, text in zip(rows["doc_id"], rows["text"]):  # one text at a time leaves Arrow's memory
                found = align(text.as_py(), first, second, names)
                held.append((chunk, doc_id.as_py(), *found))
                seen.append(found[-2])
                size, pending = size + len(seen[-1]) + 1, pending + len(seen[-1])
                if size >= chunk_pairs:
                    close()
                    chunk, seen, size = chunk + 1, [], 0
                if len(held) >= BATCH_DOCUMENTS or pending >= BATCH_PAIRS:
                    yield batch()
                    held, pending = [], 0
        if seen:
            close()
        if held:
            yield batch()

    fields = "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
    return docs.mapInArrow(run, fields)


def look_up(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """``n_best`` and ``count_sum`` of a chunk's documents, from the counts of its pairs."""
    order = np.argsort(pair := counts["pair"].to_numpy())
    pair, docs_with, best = pair[order], counts["documents"].to_numpy()[order], counts["is_best"].to_numpy()[order]
    n_best, count_sum = [], []
    for pairs, times in zip(docs["pairs"], docs["times"]):
        at, times = np.searchsorted(pair, np.asarray(pairs.values)), np.asarray(times.values)
        n_best.append(int(times[best[at]].sum()) if len(at) else 0)
        count_sum.append(int(times @ docs_with[at]) if len(at) else 0)
    out = docs.select(["doc_id", *COUNTS]).append_column("n_best", pa.array(n_best, pa.int64()))
    return out.append_column("count_sum", pa.array(count_sum, pa.int64())).append_column("groups_sha256", docs["groups_sha256"])


def align_documents(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text", chunk_pairs: int = CHUNK_PAIRS) -> DataFrame:
    """One row per document: how its two tokenizations align, and how typical its links are.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (overlapping pairs of
    tokens), ``n_best`` (links whose pair is linked in more documents than, or as many as, any other
    pair of its first id), ``count_sum`` (over the links, how many documents link their pair) and
    ``groups_sha256`` over the groups as ``a1,a2|b1;a3|b2,b3``. Texts without tokens have zeros and an
    empty digest. Repeated rows count as documents of their own; a null id stays null; other columns
    are ignored; an empty table gives an empty result.

    Documents and the counts of their pairs meet chunk by chunk. A chunk ends after ``chunk_pairs``
    distinct pairs, so no group grows with the corpus.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    known = saved(aligned(rows, tokenizer_dir, chunk_pairs), "aligned")
    linked = saved(known.where("n_a IS NULL").select("chunk", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("chunk", "p.*"), "linked")
    counts = linked.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("documents"))
    counts = saved(counts.withColumn("first_id", F.shiftright("pair", ID_BITS)), "pair_counts")
    best = counts.groupBy("first_id").agg(F.max("documents").alias("most"))
    judged = counts.join(best, "first_id").select("pair", "documents", (F.col("documents") == F.col("most")).alias("is_best"))
    wanted = linked.select("chunk", F.col("pairs").alias("pair")).join(judged, "pair")
    texts = known.where("n_a IS NOT NULL")
    fields = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return texts.groupBy("chunk").cogroup(wanted.groupBy("chunk")).applyInArrow(look_up, fields)


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two public tokenizers align over every text of the ``documents`` table."""
    return align_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])
