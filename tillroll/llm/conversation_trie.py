"""The trie of common beginnings of conversations, with what sharing them saves.

Conversations that begin with the same turns share the nodes of these turns.
Figures of whole subtrees come from an Euler tour: an enter and an exit arc
for each node, each pointing to the next one. Ranking this list gives every
arc its place, and a subtree is then the stretch between its top's two arcs,
so that one running sum over all places answers for every node at once,
however deep or uneven the trie is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import bucket_count, stored, with_position
from tillroll.session import materialize

#: Turns of a conversation that are ordered together. Longer ones are put together from such parts.
PART = 4096
#: Conversations, by ranges of their number, whose numbers are joined to one text at a time.
NAMES_BITS = 12


def _running(df: DataFrame, groups: list[str], bucket: Column, order: str, columns: list[str], total: Callable, add: Callable) -> DataFrame:
    """Replace ``columns`` by their running totals in each group, in ``order``, bucket by bucket.

    ``bucket`` must rise with ``order``. No task holds more than one bucket
    of rows, or one row for each bucket of a group.
    """
    keys = [*groups, "_bucket"]
    dealt = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = dealt.groupBy(*keys).agg(*(total(c).alias(f"_{c}") for c in columns))
    sums = sums.select(*keys, *(F.coalesce(total(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in columns))
    within = dealt.withColumns({c: total(c).over(so_far) for c in columns}).join(sums, keys)
    return within.withColumns({c: add(F.col(c), F.col(f"_{c}")) for c in columns}).drop("_bucket", *(f"_{c}" for c in columns))


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """Each beginning of each conversation: ``conv_id``, ``depth``, a 128-bit name ``a``, ``b``, and that of the beginning one turn shorter.

    The name is the exclusive or of hashes of role, text and place of its
    turns, so it can be put together from the parts of a long conversation.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.octet_length(text).cast("long").alias("size"), F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit("b"), role, text).alias("y")), "turns")
    placed = with_position(rows, ["conv_id"], F.floor(F.col("turn") / PART), ["turn", "x", "y"], "depth").withColumn("depth", F.col("depth") + 1)
    placed = placed.select("conv_id", "depth", "size", F.xxhash64("depth", "x").alias("x"), F.xxhash64("depth", "y").alias("y")).withColumns({"a": F.col("x"), "b": F.col("y")})
    named = _running(stored(placed, "placed-turns"), ["conv_id"], F.floor(F.col("depth") / PART), "depth", ["a", "b"], F.bit_xor, lambda u, v: u.bitwiseXOR(v))
    first = F.col("depth") == 1
    return named.select("conv_id", "depth", "size", "a", "b", *(F.when(first, 0).otherwise(F.col(p).bitwiseXOR(F.col(q))).alias(f"up_{p}") for p, q in (("a", "x"), ("b", "y"))))


def tour_places(nodes: DataFrame) -> DataFrame:
    """Place of each arc in the Euler tour of the trie: ``arc``, ``place`` from 0.

    ``nodes`` has ``node`` and ``parent`` (null for the root). Arc 2n enters
    node n and arc 2n + 1 leaves it. Entering leads to the first child, or out
    again; leaving leads to the next sibling, or out of the parent. The list
    is ranked by pointer jumping: in each step every arc learns how far its
    pointer's own pointer reaches, which doubles the distance.
    """
    count = nodes.count()
    # siblings are numbered in parts, since one node may have most others as children
    siblings = stored(with_position(nodes.where("parent IS NOT NULL"), ["parent"], F.pmod(F.xxhash64("node"), F.lit(bucket_count(count))), ["node"], "at"), "siblings")
    first = siblings.where("at = 0").select(F.col("parent").alias("node"), F.col("node").alias("child"))
    following = siblings.select("parent", (F.col("at") - 1).alias("at"), F.col("node").alias("next"))
    enter = nodes.join(first, "node", "left").select((2 * F.col("node")).alias("arc"), F.coalesce(2 * F.col("child"), 2 * F.col("node") + 1).alias("to"))
    leave = siblings.join(following, ["parent", "at"], "left").select((2 * F.col("node") + 1).alias("arc"), F.coalesce(2 * F.col("next"), 2 * F.col("parent") + 1).alias("to"))
    last = nodes.where("parent IS NULL").select((2 * F.col("node") + 1).alias("arc"), F.lit(None).cast("long").alias("to"))
    # an arc that has reached the end points to a negative number of its own, so no key is ever frequent
    done = -1 - F.col("arc")
    arcs = materialize(enter.union(leave).union(last).select("arc", F.coalesce("to", done).alias("to"), F.col("to").isNotNull().cast("long").alias("left")))
    for _ in range(math.ceil(math.log2(max(2 * count, 2)))):
        there = arcs.select(F.col("arc").alias("to"), F.col("to").alias("_to"), F.col("left").alias("_left"))
        beyond = F.when(F.col("_to") < 0, done).otherwise(F.coalesce("_to", "to"))
        arcs = materialize(arcs.join(there, "to", "left").select("arc", beyond.alias("to"), (F.col("left") + F.coalesce("_left", F.lit(0))).alias("left")))
    return arcs.select("arc", (2 * count - 1 - F.col("left")).alias("place"))


def subtree_sums(nodes: DataFrame, columns: list[str]) -> DataFrame:
    """``node`` and the sums of ``columns`` over its subtree, itself included."""
    places = tour_places(nodes.select("node", "parent"))
    values = nodes.select((2 * F.col("node")).alias("arc"), *columns)
    arcs = stored(places.join(values, "arc", "left").select("arc", "place", *(F.coalesce(c, F.lit(0)).alias(c) for c in columns), *(F.coalesce(c, F.lit(0)).alias(f"own_{c}") for c in columns)), "tour")
    part = max(PART, math.isqrt(2 * nodes.count()))
    summed = _running(arcs, [], F.floor(F.col("place") / part), "place", columns, F.sum, lambda u, v: u + v)
    leaves = F.col("arc") % 2 == 1
    return summed.groupBy(F.shiftright("arc", 1).alias("node")).agg(*(F.sum(F.when(leaves, F.col(c)).otherwise(F.col(f"own_{c}") - F.col(c))).alias(c) for c in columns))


def joined_digests(names: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``digest``: SHA-256 of the ``conv_id`` of each key, ascending and separated by commas.

    A digest needs its numbers in order. They are joined to texts by ranges
    first, and these go through the hash one at a time, so memory is bounded
    for any number of them.
    """
    parts = names.groupBy(*keys, F.shiftright("conv_id", NAMES_BITS).alias("_range")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("_names"))
    schema = ", ".join(f"{k} {names.schema[k].dataType.simpleString()}" for k in keys) + ", digest string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for *key, text in zip(*(c.to_pylist() for c in batch.columns)):
                if key == last:
                    state.update(b"," + text.encode())
                    continue
                if last is not None:
                    done.append((*last, state.hexdigest()))
                last, state = key, hashlib.sha256(text.encode())
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip([*keys, "digest"], row)) for row in done])
        if last is not None:
            yield pa.RecordBatch.from_pylist([dict(zip([*keys, "digest"], (*last, state.hexdigest())))])

    return parts.repartition(*keys).sortWithinPartitions(*keys, "_range").select(*keys, "_names").mapInArrow(digest, schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all beginnings of conversations, one row for each node.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by ``turn``, null first, and those of one number in an order that
    follows from their content alone; null roles and texts count as empty, and
    rows without a ``conv_id`` are left out. ``conversations`` may name further ones (``conv_id``) that have no
    turns and so belong to the root only. Without any there is no row.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``
    (null for the root), ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (bytes of last texts that members beyond the first need
    not store again, over the subtree) and ``ends_sha256`` (of the members
    that end at the node).
    """
    prefixes = stored(conversation_prefixes(turns), "prefixes")
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end"))
    if conversations is not None:
        nowhere = F.struct(F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
        more = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), nowhere.alias("end"))
        ends = ends.union(more).groupBy("conv_id").agg(F.max("end").alias("end"))
    ends = stored(ends.select("conv_id", "end.*"), "conversation-ends")

    zero = F.lit(0).cast("long")
    root = ends.groupBy().agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        zero.alias("depth"), zero.alias("a"), zero.alias("b"), "conv_id", "n_convs", zero.alias("size"), F.lit(None).cast("long").alias("up_a"), F.lit(None).cast("long").alias("up_b"))
    nodes = prefixes.groupBy("depth", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"))
    # numbered in a stored table, so the numbers stay the same whenever it is read
    nodes = stored(root.union(nodes).withColumn("node", F.monotonically_increasing_id()), "trie-nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(above, ["depth", "up_a", "up_b"], "left")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", zero), "n_leaves": F.col("n_children").isNull().cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("size")}), "trie")

    sums = subtree_sums(nodes, ["n_leaves", "saved_tokens"])
    return nodes.drop("n_leaves", "saved_tokens").join(sums, "node").join(joined_digests(ends, ["depth", "a", "b"]), ["depth", "a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
