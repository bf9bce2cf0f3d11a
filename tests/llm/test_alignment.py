"""Aligned tokenizers against a comparison of all byte ranges."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

from foldframe.llm.alignment import align_documents, aligned_documents, tokenizers
from tests.conftest import data_dir

# Made-up texts, some odd on purpose.
TEXTS = [
    "The cat sat on the mat.", "The cat sat on the mat.", "", None, "  two  blanks\t\n", "naïve café 東京 🙂🙃", "▁ block", "<|endoftext|> <s> [UNK]",
    "a", "x" * 5000, "the " * 300, "don't\x00stop",
]


def plainly(texts):
    """Every overlapping pair by comparing byte ranges."""
    first, second = tokenizers(os.environ["TOKENIZER_DIR"])
    docs, having = [], Counter()
    for text in texts:
        spans = []
        for tokenizer in (first, second):
            ids, at, out = tokenizer.encode(text or ""), 0, []
            for i in ids:
                out.append((i, at, at := at + len(tokenizer.pieces[i])))
            spans.append(out if text and b"".join(tokenizer.pieces[i] for i in ids) == f" {text}".encode() else [])
        a, b = spans if all(spans) else ([], [])
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        having.update(set(links))
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        lines = [
            ",".join(str(x[0]) for x in a if start < x[2] <= end) + "|" + ",".join(str(y[0]) for y in b if start < y[2] <= end)
            for start, end in zip([0, *cuts], cuts)
        ]
        docs.append((len(a), len(b), len(lines), links, sha256(";".join(lines).encode()).hexdigest() if a else ""))
    most = defaultdict(int)
    for (x, _), n in having.items():
        most[x] = max(most[x], n)
    return [
        (*counts, len(links), sum(having[p] == most[p[0]] for p in links), sum(having[p] for p in links), digest)
        for *counts, links, digest in docs
    ]


def test_alignment_equals_comparing_all_byte_ranges(spark):
    rows = [(i, text, "extra", 1) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chunk string, n_a int").repartition(3)
    for chunk_pairs in (1_000_000, 20):
        found = align_documents(docs, os.environ["TOKENIZER_DIR"], chunk_pairs=chunk_pairs).orderBy("doc_id").collect()
        assert [tuple(row)[1:] for row in found] == plainly(TEXTS)


def test_empty_table_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert align_documents(none, os.environ["TOKENIZER_DIR"]).collect() == []
    two = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert [row.count_sum for row in align_documents(two, os.environ["TOKENIZER_DIR"]).collect()] == [4, 4]


def test_query_returns_every_document(spark):
    folder = data_dir("sf0.001")
    found = aligned_documents(spark, folder)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
