"""The tree of conversations that share their first turns, and totals over all its subtrees.

Conversations that begin alike share a node for each common sequence of first turns. Totals over
subtrees come from tree contraction: every round rakes all leaves into their parents and cuts nodes
out of unary chains, so that long conversations take few rounds too. Cut nodes are given back
afterwards and get their totals from the node that was below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldframe.llm.tables import PLACE_BITS, in_order, saved
from foldframe.llm.words import word_count

#: Ids that are handed over as one piece of text on their way into a digest.
PIECE_IDS = 100_000
KEY = ["key1", "key2"]


def along(placed: DataFrame, key: str, values: dict[str, tuple]) -> DataFrame:
    """Add running aggregates over the rows of each key up to the present one.

    ``placed`` comes from :func:`in_order` with ``key`` first. ``values`` maps a new column to the
    aggregate function and its input. A key's rows may cover many partitions: each partition passes
    on what it holds of a key, which is at most two keys that are shared with its neighbours.
    """
    part = F.shiftright("at", PLACE_BITS)
    held = placed.withColumn("part", part).groupBy("part", key).agg(*[f(c).alias(f"{name}_held") for name, (f, c) in values.items()])
    parts = Window.partitionBy(key)
    earlier = parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = held.withColumn("parts", F.count(F.lit(1)).over(parts)).where("parts > 1")
    # bit_xor of two values or sum of two counts: the aggregate itself joins the parts.
    join = {name: F.sum if f is F.count else f for name, (f, _) in values.items()}
    held = held.select(F.col("part").alias("held_part"), F.col(key).alias("held_key"), *[join[n](f"{n}_held").over(earlier).alias(f"{n}_held") for n in values])
    inside = Window.partitionBy("part", key).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = placed.withColumn("part", part).withColumns({name: f(c).over(inside) for name, (f, c) in values.items()})
    rows = rows.join(F.broadcast(held), (F.col("part") == F.col("held_part")) & (F.col(key) == F.col("held_key")), "left")
    for name, f in join.items():
        before = F.coalesce(f"{name}_held", F.lit(0))
        rows = rows.withColumn(name, F.col(name) + before if f is F.sum else F.col(name).bitwiseXOR(before))
    return rows.drop("part", "held_part", "held_key", *[f"{name}_held" for name in values])


def numbered(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``role`` and ``text`` of all turns, ordered by ``turn``, null first.

    Null roles and texts become empty. Turns with equal numbers are ordered by role and text. Rows
    without a ``conv_id`` belong to no conversation and are left out.
    """
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    )
    placed = in_order(turns, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "turns")
    places = along(placed.select("at", "conv_id"), "conv_id", {"place": (F.count, F.lit(1))})
    return placed.join(places.select("at", "place"), "at").select("conv_id", "place", "role", "text")


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and, for each of ``values``, the sum over the node and all below it.

    ``tree`` has a row per ``node`` (long) with its ``parent`` (null for a root) and the values. Nodes
    with many children are no trouble: children are summed up before they meet their parent.
    """
    passed = [f"{v}_passed" for v in values]  # sums of cut nodes between a node and its present parent
    active = tree.select("node", "parent", *values, *[F.lit(0).cast("long").alias(p) for p in passed])
    raked, cuts = [], []
    while True:
        children = active.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("children"), F.bit_xor("node").alias("child"))
        state = saved(active.join(children, "node", "left"), "tree")
        leaves = state.where("children IS NULL")
        raked.append(leaves.select("node", *values))
        gone = leaves.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            F.count(F.lit(1)).alias("gone"), F.bit_xor("node").alias("gone_child"), *[F.sum(F.col(v) + F.col(p)).alias(f"{v}_gone") for v, p in zip(values, passed)]
        )
        # The bits of all children without those of the raked ones are the bits of the one left, if it is one.
        rest = state.where("children IS NOT NULL").join(gone, "node", "left").select(
            "node", "parent", *[(F.col(v) + F.coalesce(f"{v}_gone", F.lit(0))).alias(v) for v in values], *passed,
            (F.col("children") - F.coalesce("gone", F.lit(0))).alias("children"),
            F.col("child").bitwiseXOR(F.coalesce("gone_child", F.lit(0))).alias("child"),
        )
        rank = {c: F.xxhash64(F.lit(len(raked)), c) for c in ("node", "parent", "child")}
        cut = (F.col("children") == 1) & F.col("parent").isNotNull() & (rank["node"] < rank["parent"]) & (rank["node"] < rank["child"])
        above = rest.where(cut).select(
            F.col("child").alias("node"), F.col("node").alias("above"), F.col("parent").alias("next_parent"),
            *[F.col(v).alias(f"{v}_above") for v in values], *[F.col(p).alias(f"{p}_above") for p in passed],
        )
        joined = rest.where(~cut).join(above, "node", "left").select(
            "node", F.coalesce("next_parent", "parent").alias("parent"), *values, "above",
            *[(F.col(f"{v}_above") + F.col(p)).alias(f"{v}_above") for v, p in zip(values, passed)],
            *[(F.col(p) + F.coalesce(F.col(f"{v}_above") + F.col(f"{p}_above"), F.lit(0))).alias(p) for v, p in zip(values, passed)],
        )
        joined = saved(joined, "tree")
        if joined.isEmpty():
            break
        cuts.append(joined.where("above IS NOT NULL").select("node", "above", *[f"{v}_above" for v in values]))
        active = joined.select("node", "parent", *values, *passed)

    def together(tables: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionAll, tables)

    below = saved(together(raked).join(together(cuts).select("node"), "node", "left_semi"), "tree") if cuts else None
    restored = []
    for cut in reversed(cuts):
        known = together([below, *restored])
        found = cut.join(known, "node").select(F.col("above").alias("node"), *[(F.col(v) + F.col(f"{v}_above")).alias(v) for v in values])
        restored.append(saved(found, "tree"))
    return together([*raked, *restored])


def id_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ``conv_id`` of each key, in ascending order.

    Each partition of the sorted ids hands on few long pieces of text. A digest runs over its text
    from first to last, so those of one key pass one task, as a stream.
    """
    named = pa.schema([("key1", pa.int64()), ("key2", pa.int64()), ("part", pa.int64()), ("ids", pa.string())])
    hashed = pa.schema([("key1", pa.int64()), ("key2", pa.int64()), ("ends_sha256", pa.string())])

    def batches_of(rows: list, schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, key, ids, out, held = TaskContext.get().partitionId() << PLACE_BITS, None, [], [], 0
        for rows in batches:
            for *now, conv_id in zip(*(rows[c].to_pylist() for c in (*KEY, "conv_id"))):
                if now != key or len(ids) >= PIECE_IDS:
                    if ids:
                        out.append((*key, part, ",".join(ids)))
                        part += 1
                    key, ids = now, []
                ids.append(str(conv_id))
                held += 1
                if held >= PIECE_IDS and out:
                    yield batches_of(out, named)
                    out, held = [], 0
        if ids:
            out.append((*key, part, ",".join(ids)))
        if out:
            yield batches_of(out, named)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for rows in batches:
            out = []
            for *now, ids in zip(*(rows[c].to_pylist() for c in (*KEY, "ids"))):
                if now == key:
                    running.update(f",{ids}".encode())
                else:
                    if key:
                        out.append((*key, running.hexdigest()))
                    key, running = now, sha256(ids.encode())
            if out:
                yield batches_of(out, hashed)
        if key:
            yield batches_of([(*key, running.hexdigest())], hashed)

    order = [*KEY, "conv_id"]
    pieces = members.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, "key1 long, key2 long, part long, ids string")
    pieces = saved(pieces, "id_pieces")
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "part").mapInArrow(digest, "key1 long, key2 long, ends_sha256 string")


def prefix_tree(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """A row per distinct sequence of first turns (role and text), from the empty one, which all share.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts count as empty, null turns
    come first, and rows without ``conv_id`` are left out. ``ids`` may name conversations (``conv_id``)
    that have no turns. Repeated rows are turns of their own. Other columns are ignored. Without any
    conversation the result is empty.

    Returns ``conv_id`` (the smallest that begins so), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (ends of the subtree), ``saved_tokens`` (words of the subtree's last
    turns that need no second pass when common beginnings are processed once) and ``ends_sha256`` of
    the ids that end here. A node is known by a 128-bit hash of its turns and their places.
    """
    turns = numbered(conversations).select(
        "conv_id", "place", word_count(F.col("text")).alias("words"), *[F.xxhash64(F.lit(i), "place", "role", "text").alias(f"turn{i}") for i in (1, 2)]
    )
    placed = in_order(turns, [F.col("conv_id"), F.col("place")], "hashed_turns")
    paths = along(placed, "conv_id", {"key1": (F.bit_xor, "turn1"), "key2": (F.bit_xor, "turn2")})
    nodes = paths.groupBy("place", *KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
        *[F.min(F.col(f"key{i}").bitwiseXOR(F.col(f"turn{i}"))).alias(f"parent{i}") for i in (1, 2)],
    )
    ends = placed.groupBy("conv_id").agg(F.bit_xor("turn1").alias("key1"), F.bit_xor("turn2").alias("key2"))
    if ids is not None:
        known = ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        ends = ends.join(known, "conv_id", "full")
    ends = saved(ends.select("conv_id", *[F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in KEY]), "ends")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").selectExpr(
        "0 AS place", "0L AS key1", "0L AS key2", "conv_id", "n_convs", "0L AS words", "CAST(NULL AS BIGINT) AS parent1", "CAST(NULL AS BIGINT) AS parent2"
    )
    nodes = saved(root.unionByName(nodes).withColumn("node", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select(F.col("key1").alias("parent1"), F.col("key2").alias("parent2"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = saved(nodes.join(parents, ["parent1", "parent2"], "left"), "nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = saved(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")), "nodes")
    totals = subtree_totals(
        nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")),
        ["n_leaves", "saved_tokens"],
    )
    return nodes.join(totals, "node").join(id_digests(ends), KEY, "left").select(
        "conv_id", F.col("place").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"),
    )
