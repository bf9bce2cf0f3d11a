"""Conversation trees against nested dictionaries, and subtree totals against plain recursion."""

import random
import re
from collections import defaultdict
from hashlib import sha256

from foldframe.llm.conversation_tree import prefix_tree, subtree_totals
from foldframe.llm.words import WORD


def plainly(conversations):
    """All nodes from a dictionary of first turns to the conversations that begin so."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    out = []
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        words = sum((len(members[p]) - 1) * len(re.findall(WORD, p[-1][1])) for p in below if p)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        out.append((min(ids), len(path), parent, len(ids), len(children), len(leaves), words, sha256(ends.encode()).hexdigest()))
    return sorted(out)


def test_tree_equals_nested_dictionaries(spark):
    rng = random.Random(2)
    conversations = {7: [("user", "long")] * 40, 8: [("user", "long")] * 30 + [("user", "other")]}
    for i in range(10, 130):  # made-up turns
        conversations[i] = [(rng.choice(["user", "bot"]), rng.choice(["a", "b c", ""])) for _ in range(rng.randrange(1, 6))]
    rows = [(i, None if n == 0 else n, role or None, text or None, n) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", 0)], "conv_id long, turn int, role string, text string, place int")
    conversations |= {3: [], 500: []}
    ids = spark.createDataFrame([(i,) for i in [3, 3, 7, 500, None]], "conv_id long")
    found = prefix_tree(table.repartition(5), ids)
    assert sorted(tuple(row) for row in found.collect()) == plainly(conversations)


def test_repeated_rows_and_empty_table(spark):
    row = (1, 0, "user", "hi there")
    found = prefix_tree(spark.createDataFrame([row, row], "conv_id long, turn long, role string, text string"))
    assert sorted(tuple(r)[:7] for r in found.collect()) == [(1, 0, None, 1, 1, 1, 0), (1, 1, 1, 1, 1, 1, 0), (1, 2, 1, 1, 0, 1, 0)]
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_subtree_totals_equal_recursion(spark):
    rng = random.Random(6)
    parents = {0: None, 1000: None} | {i: i - 1 for i in range(1, 60)}  # a chain, then random branches and a hub
    for i in range(60, 400):
        parents[i] = rng.choice([0, 59, i - 1, rng.randrange(i)])
    own = {i: rng.randrange(10) for i in parents}
    expected = dict(own)
    for i in sorted((i for i in parents if parents[i] is not None), reverse=True):
        expected[parents[i]] += expected[i]
    tree = spark.createDataFrame([(i, p, own[i]) for i, p in parents.items()], "node long, parent long, size long")
    assert {r.node: r.size for r in subtree_totals(tree, ["size"]).collect()} == expected
