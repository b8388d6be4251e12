"""A trie over conversations that begin alike, built as burst tries.

A conversation is the sequence of its turn ids. All conversations below one
trie head form a container. A container with too many different conversations
is burst: its members move to containers under the next turn id at which they
part, and the head stays behind. What remains is sorted and swept: a task
reads the conversations of a container in order and closes a node as soon as
no later one can begin with it. Heads are few, and their figures add up from
the containers below them.

Equal conversations are counted once before anything is dealt out, so a chat
that a third of all rows repeat is one entry. A task holds the open nodes of
one container and the turn ids of one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.lineage import cut_lineage
from .joins import narrow

CONTAINER = 1000
NOTHING = hashlib.sha256(b"").hexdigest()
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string")


def turn_sequences(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its turns in order: ``turns`` (128-bit ids) and ``chars`` (code points).

    Null roles and texts count as empty. Rows are ordered by ``turn``, null
    first; rows with the same turn keep an order that depends on their role
    and text alone. The texts stay behind: a conversation must fit in memory
    as ids only.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    name = F.substring(F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)),
                       1, 16)
    rows = turns.select("conv_id", F.struct("turn", F.xxhash64(role, text).alias("tie"), name.alias("id"),
                                            F.char_length(text).alias("chars")).alias("row"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return ordered.select("conv_id", F.col("rows.id").alias("turns"), F.col("rows.chars").alias("chars"))


def distinct_sequences(sequences: DataFrame) -> DataFrame:
    """Every different sequence once: ``turns``, ``chars``, its ``convs``, the ``first`` conv_id and the digest of all."""
    key = F.sha2(F.array_join(F.transform("turns", F.hex), ""), 256)
    counted = sequences.groupBy("turns").agg(F.min("chars").alias("chars"), F.count(F.lit(1)).alias("convs"),
                                             F.min("conv_id").alias("first")).withColumn("key", key)
    counted = cut_lineage(counted)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digests of the ids of each key, which arrive together and in order."""
        name, digest = None, None
        for batch in batches:
            done = []
            for own, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own != name:
                    done += [(name, digest.hexdigest())] if digest else []
                    name, digest = own, hashlib.sha256(str(conv).encode())
                else:
                    digest.update(b",%d" % conv)
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], names=["key", "ends"])
        if digest:
            yield pa.RecordBatch.from_pydict({"key": [name], "ends": [digest.hexdigest()]})

    repeated = narrow(counted.where("convs > 1").select("key"))
    ends = (sequences.select(key.alias("key"), "conv_id").join(repeated, "key").repartition("key")
            .sortWithinPartitions("key", "conv_id").mapInArrow(digests, "key string, ends string"))
    return counted.join(ends, "key", "left").select(
        "turns", "chars", "convs", "first", F.coalesce("ends", F.sha2(F.col("first").cast("string").cast("binary"), 256)).alias("ends"))


def prefix(column: str, length: str) -> F.Column:
    """The first turns of a sequence."""
    return F.slice(column, F.lit(1), F.col(length))


def burst(sequences: DataFrame, most: int) -> DataFrame:
    """``sequences`` with ``depth``, the number of turns that lead to the container of each.

    Each round looks only at containers that are still too large. They are
    burst where their members part, not turn by turn.
    """
    placed = sequences.withColumns({"depth": F.lit(0), "open": F.lit(True)})
    settled = []
    while True:
        held = placed.groupBy(prefix("turns", "depth").alias("head")).agg(
            F.count(F.lit(1)).alias("members"), F.min("turns").alias("low"), F.max("turns").alias("high"))
        # The smallest and the largest sequence have in common what all have.
        same = F.aggregate(F.arrays_zip("low", "high"), F.struct(F.lit(0).alias("n"), F.lit(True).alias("on")), lambda s, t: F.struct(
            (s["n"] + (s["on"] & t["low"].eqNullSafe(t["high"])).cast("int")).alias("n"),
            (s["on"] & t["low"].eqNullSafe(t["high"])).alias("on")), lambda s: s["n"])
        large = narrow(held.where(F.col("members") > most).select("head", same.alias("common")))
        if large.isEmpty():
            break
        dealt = placed.withColumn("head", prefix("turns", "depth")).join(large, "head", "left").drop("head")
        settled.append(dealt.where("common is null").drop("common"))
        # A conversation that ends where the others go on stays with the head.
        placed = cut_lineage(dealt.where("common is not null")
                             .withColumn("depth", F.least(F.size("turns"), F.col("common") + 1))
                             .withColumn("open", F.size("turns") > F.col("common")).drop("common"))
        settled.append(placed.where("not open"))
        placed = placed.where("open")
    for part in settled:
        placed = placed.unionByName(part)
    return placed


class Node:
    """An open node of the sweep."""

    __slots__ = ("depth", "chars", "convs", "first", "ends", "children", "leaves", "saved")

    def __init__(self, depth: int, chars: int):
        self.depth, self.chars, self.convs, self.first, self.ends = depth, chars, 0, None, NOTHING
        self.children, self.leaves, self.saved = [], 0, 0

    def close(self, above: Node | None) -> list[tuple]:
        """The finished rows of the children, whose parent is known now; this node is added to the one above."""
        self.leaves = self.leaves or 1
        self.saved += (self.convs - 1) * self.chars
        rows = [(*row[:2], self.first, *row[3:]) for row in self.children]
        own = (self.first, self.depth, None, self.convs, len(self.children), self.leaves, self.saved, self.ends)
        if above is None:
            return [*rows, own]
        above.children.append(own)
        above.convs += self.convs
        above.first = self.first if above.first is None else min(above.first, self.first)
        above.leaves += self.leaves
        above.saved += self.saved
        return rows


def sweep(sequences: Iterator[tuple]) -> Iterator[tuple[list[tuple], tuple]]:
    """Rows of closed nodes, from ``(depth, turns, chars, convs, first, ends)`` in order; with each container's last come its turns."""
    path: list[Node] = []
    before: list = []
    at = 0

    def close(depth: int) -> list[tuple]:
        rows = []
        while path and path[-1].depth > depth:
            node = path.pop()
            rows += node.close(path[-1] if path else None)
        return rows

    for depth, turns, chars, convs, first, ends in sequences:
        same = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(before, turns)))
        if path and (depth != at or same < depth):
            yield close(-1), before[:at]
        elif path:
            yield close(same), ()
        if not path:
            path.append(Node(depth, chars[depth - 1] if depth else 0))
        for d in range(path[-1].depth + 1, len(turns) + 1):
            path.append(Node(d, chars[d - 1]))
        node = path[-1]
        node.convs, node.ends = node.convs + convs, ends
        node.first = first if node.first is None else min(node.first, first)
        before, at = turns, depth
    if path:
        yield close(-1), before[:at]


def container_nodes(placed: DataFrame) -> DataFrame:
    """All nodes inside containers, as ``NODE``; the top of a container also has the ``head`` turns that lead to it."""
    fields = ["depth", "turns", "chars", "convs", "first", "ends"]
    names = [c.split()[0] for c in NODE.split(", ")]
    types = [pa.string() if n == "ends_sha256" else pa.int64() for n in names] + [pa.list_(pa.binary())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[*names, "head"])

        for closed, head in sweep(row for b in batches for row in zip(*[c.to_pylist() for c in b.columns])):
            rows += [(*row, None) for row in closed]
            if closed and (head or closed[-1][1] == 0):
                rows[-1] = (*closed[-1], list(head))
            if len(rows) >= 4096:
                yield batch()
                rows = []
        if rows:
            yield batch()

    return (placed.select(*fields, prefix("turns", "depth").alias("head")).repartition("head")
            .sortWithinPartitions("head", "turns").select(*fields).mapInArrow(run, f"{NODE}, head array<binary>"))


def prefix_nodes(sequences: DataFrame, container: int = CONTAINER) -> DataFrame:
    """Every node of the trie over ``sequences`` (see :func:`turn_sequences`).

    A node stands for all conversations that begin with the same turns. Per
    node: its smallest member ``conv_id``, ``depth``, the ``parent_conv_id``
    (null for the root), members, children and leaves below, the code points
    that storing each shared turn once saves in its subtree, and a digest of
    the members that end there. Conversations without turns belong to the root
    alone. An empty table has no nodes.
    """
    placed = cut_lineage(burst(distinct_sequences(sequences), container))
    nodes = cut_lineage(container_nodes(placed.where("open")))
    inner, tops = nodes.where("head is null").drop("head"), nodes.where("head is not null")

    # Heads: what lies below adds up for every one of its beginnings.
    lengths = placed.groupBy(prefix("turns", "depth").alias("head")).agg(F.min(prefix("chars", "depth")).alias("chars"))
    below = tops.join(lengths, "head").select(
        "head", "chars", (F.size("head") - 1).alias("last"), F.col("n_convs").alias("convs"), F.col("conv_id").alias("first"),
        F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved"), F.lit(None).cast("string").alias("ends"))
    ended = placed.where("not open").select(
        F.col("turns").alias("head"), "chars", F.size("turns").alias("last"), "convs", "first", F.lit(0).cast("long").alias("leaves"),
        F.lit(0).cast("long").alias("saved"), "ends")
    parts = (below.unionByName(ended).where("last >= 0").withColumn("depth", F.explode(F.sequence(F.lit(0), "last")))
             .withColumn("ends", F.when(F.size("head") == F.col("depth"), F.col("ends"))))
    heads = cut_lineage(parts.groupBy(prefix("head", "depth").alias("head"), "depth").agg(
        F.min(F.when(F.col("depth") > 0, F.get("chars", F.col("depth") - 1)).otherwise(0)).alias("chars"),
        F.sum("convs").alias("n_convs"), F.min("first").alias("conv_id"), F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved"), F.max("ends").alias("ends")))
    above = F.slice("head", F.lit(1), F.size("head") - 1)
    own = (heads.select("head", ((F.col("n_convs") - 1) * F.col("chars")).alias("own"),
                        F.explode(F.sequence(F.lit(0), "depth")).alias("at"))
           .groupBy(prefix("head", "at").alias("head")).agg(F.sum("own").alias("own")))
    children = (tops.select("head").unionByName(heads.select("head")).where(F.size("head") > 0)
                .groupBy(above.alias("head")).agg(F.count(F.lit(1)).alias("n_children")))
    parents = narrow(heads.select(F.col("head").alias("above"), F.col("conv_id").alias("parent")))
    named = heads.join(own, "head").join(children, "head").select(
        "head", "conv_id", F.col("depth").cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", (F.col("saved") + F.col("own")).alias("saved_tokens"),
        F.coalesce("ends", F.lit(NOTHING)).alias("ends_sha256"))
    outer = (tops.unionByName(named).withColumn("above", F.when(F.size("head") > 0, above)).join(parents, "above", "left")
             .withColumn("parent_conv_id", F.col("parent")))
    return inner.unionByName(outer.select(inner.columns))
