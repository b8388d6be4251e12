"""Exact Jaccard join of documents on word shingles, with count-vector R-trees.

A document's shingles are hashed into groups, and the group counts are a point.
Two documents share at most the sum of the coordinate minima of their points,
so an R-tree over the points finds all documents that can be similar enough,
and only those are compared shingle by shingle.

A tree over a whole corpus would hardly prune, so documents are first dealt to
buckets in which no similar pair is missed: of two sets with similarity t, the
rarest (1 - t) share of one always meets that of the other. The steps are

1. count shingles over all documents in a table of fixed size (only their
   order by rarity depends on it, not the result),
2. describe each document by set size, set hash, rarest shingles and point,
   and let documents with equal sets be represented by the first of them,
3. search the points of each bucket; what may be similar forms clusters,
4. bring the texts of each cluster together and verify by their full sets.

Large buckets and clusters are cut into tiles that meet pairwise, so no task
holds more than two tiles. Tasks return at most one link per document they
hold, since only connections count, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graphs import component_labels
from ..operators.lineage import cut_lineage
from ..sources import read_table, run_folder
from .joins import located, narrow, without
from .shingles import shingle_sets

CELL_BITS, BLOCK_BITS = 21, 16
LEAF, FAN = 16, 8
TILE_DOCS, TILE_SHINGLES = 4096, 4_000_000


def text_rows(batch: pa.RecordBatch, step: int = 256) -> Iterator[tuple]:
    """(id, text) of a batch, of which only a part is turned into Python objects at a time."""
    for at in range(0, len(batch), step):
        part = batch.slice(at, step)
        yield from zip(part.column(0).to_pylist(), part.column(1).to_pylist())


def text_batches(batches: Iterator[pa.RecordBatch], most_chars: int = 2_000_000) -> Iterator[tuple[list, list]]:
    """(ids, texts) in groups of bounded size, from batches of an id and a text column."""
    for batch in batches:
        ids, texts, held = [], [], 0
        for name, text in text_rows(batch):
            ids.append(name)
            texts.append(text)
            held += len(text or "")
            if held > most_chars:
                yield ids, texts
                ids, texts, held = [], [], 0
        if ids:
            yield ids, texts


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents' shingles fall into each of 2**CELL_BITS cells, over all of ``docs`` (id, text).

    The counts have the smallest type that holds them all.
    """

    def packed(block: int, counts: np.ndarray) -> pa.RecordBatch:
        kind = np.min_scalar_type(counts.max())
        return pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "bytes": pa.array([kind.itemsize], pa.int32()),
                                           "counts": [counts.astype(kind).tobytes()]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.uint64)
        for _, texts in text_batches(batches):
            found = np.concatenate(shingle_sets(texts, size))
            cells += np.bincount((found >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(cells)).view(np.uint64)
        for block, part in enumerate(cells.reshape(-1, 1 << BLOCK_BITS)):
            if part.any():
                yield packed(block, part)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                total = totals.setdefault(row["block"], np.zeros(1 << BLOCK_BITS, np.uint64))
                total += np.frombuffer(row["counts"], f"u{row['bytes']}")
        for block, total in totals.items():
            yield packed(block, total)

    kind = "block int, bytes int, counts binary"
    totals = docs.mapInArrow(count, kind).repartition("block").mapInArrow(add, kind).collect()  # 32 rows at most
    cells = np.zeros((1 << CELL_BITS - BLOCK_BITS, 1 << BLOCK_BITS), f"u{max((t['bytes'] for t in totals), default=1)}")
    for block, size_of, counts in totals:
        cells[block] = np.frombuffer(counts, f"u{size_of}")
    return cells.ravel()


def count_vector(hashes: np.ndarray) -> np.ndarray:
    """The group counts of a set, with about two shingles a group.

    The number of groups is a power of two, and neighbouring groups of a
    longer vector add up to those of a shorter one.
    """
    bits = max(5, (max(1, len(hashes) // 2) - 1).bit_length())
    while True:
        counts = np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        if counts.max(initial=0) < 256:
            return counts.astype(np.uint8)
        bits += 1


def fold(vector: np.ndarray, groups: int) -> np.ndarray:
    """A count vector summed down to fewer groups."""
    return vector.reshape(groups, -1).sum(axis=1, dtype=np.int32)


class CountTree:
    """An R-tree over count vectors, loaded in order of set size.

    A node keeps the largest count of each group and the range of set sizes
    below it, so the sum of coordinate minima with a query bounds the overlap
    with every point below.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        """``points`` must be sorted by ``sizes``."""
        self.levels = [(points, sizes, sizes)]
        step = LEAF
        while len(self.levels[-1][0]) > LEAF:
            top, low, high = self.levels[-1]
            cuts = np.arange(0, len(top), step)
            self.levels.append((np.maximum.reduceat(top, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)))
            step = FAN

    def search(self, point: np.ndarray, size: int, share: Fraction) -> np.ndarray:
        """Positions of all points that may reach the Jaccard similarity ``share`` with the query."""
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            top, low, high = self.levels[depth]
            near = (share.denominator * high[nodes] >= share.numerator * size) & (
                share.numerator * low[nodes] <= share.denominator * size)
            nodes = nodes[near]
            bound = np.minimum(top[nodes], point).sum(axis=1)
            least = np.maximum(low[nodes], 0) + size
            nodes = nodes[bound * (share.numerator + share.denominator) >= share.numerator * least]
            if depth:
                step = LEAF if depth == 1 else FAN
                below = len(self.levels[depth - 1][0])
                nodes = (nodes[:, None] * step + np.arange(step)).ravel()
                nodes = nodes[nodes < below]
        return nodes


def link_block(ids: list, sizes: np.ndarray, vectors: list[np.ndarray], share: Fraction,
               similar: Callable[[int, int], bool] | None = None) -> list[tuple]:
    """Links that connect what is similar within a block, each from a document to the smallest id of its group.

    Without ``similar`` every pair whose bound suffices counts as linked.
    """
    root = list(range(len(ids)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    groups = np.array([len(v) for v in vectors])
    for width in np.unique(groups):
        own = groups == width
        reach = np.flatnonzero((groups >= width) & (share.numerator * sizes <= share.denominator * sizes[own].max()))
        reach = reach[np.argsort(sizes[reach], kind="stable")]
        tree = CountTree(np.array([fold(vectors[i], width) for i in reach]), sizes[reach])
        for at in np.flatnonzero(own[reach]):
            i = reach[at]
            for j in reach[tree.search(tree.levels[0][0][at], sizes[i], share)]:
                if (own[j] and j <= i) or find(i) == find(j):
                    continue
                if similar is None or similar(i, j):
                    root[find(i)] = find(j)
    firsts: dict[int, int] = {}
    for i in sorted(range(len(ids)), key=ids.__getitem__):
        firsts.setdefault(find(i), i)
    return [(ids[firsts[find(i)]], ids[i]) for i in range(len(ids)) if firsts[find(i)] != i]


def similar_sets(a: np.ndarray, b: np.ndarray, share: Fraction) -> bool:
    """Whether two sorted sets have at least the Jaccard similarity ``share``."""
    if len(a) > len(b):
        a, b = b, a
    both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return both * share.denominator >= share.numerator * (len(a) + len(b) - both)


def describe(docs: DataFrame, size: int, share: Fraction) -> DataFrame:
    """Per row of ``docs`` (id, text): ``id``, ``n``, two set hashes, the rarest shingles and the count vector."""
    rarity = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, size))  # 16 MB whatever the corpus
    kind = docs.dtypes[0][1]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = rarity.value
        for ids, texts in text_batches(batches):
            rows = []
            for hashes in shingle_sets(texts, size):
                n = len(hashes)
                prefix = n + share.numerator * n // -share.denominator + 1 if n else 0
                order = np.argsort(counts[(hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)], kind="stable")
                rows.append((n, int(hashes.sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(
                    hashes * (hashes >> np.uint64(7)), initial=np.uint64(0)).view(np.int64)),
                    hashes[order[:prefix]].view(np.int64), count_vector(hashes).tobytes() if n else b""))
            n, total, mixed, keys, vectors = zip(*rows)
            offsets = pa.array(np.cumsum([0] + [len(k) for k in keys]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, type_of(kind)), pa.array(n, pa.int64()), pa.array(total, pa.int64()), pa.array(mixed, pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(keys))), pa.array(vectors, pa.binary())],
                names=["id", "n", "set_sum", "set_mix", "rarest", "vector"])

    return docs.mapInArrow(sketch, f"id {kind}, n long, set_sum long, set_mix long, rarest array<long>, vector binary")


def type_of(kind: str) -> pa.DataType:
    """The Arrow type of an id column."""
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]


def tiled(members: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """``members`` dealt to blocks: small groups whole, large ones as pairs of tiles.

    ``groups`` has the ``members`` and ``load`` (shingles) of each group.
    """
    tiles = F.ceil(F.greatest(F.col("members") / TILE_DOCS, F.col("load") / TILE_SHINGLES)).cast("int")
    dealt = members.join(groups.select(group, tiles.alias("tiles")), group)
    own = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    return (dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
            .drop("own", "other", "tiles"))


def link_blocks(blocks: DataFrame, group: str, columns: list[str], link: Callable[[list[tuple]], list[tuple]],
                read: Callable[[list], list]) -> DataFrame:
    """Apply ``link`` to the rows of every block; a task holds one block at a time. Returns links ``a``, ``b``.

    ``read`` turns some values of the last column into what a block holds of them.
    """
    kind = dict(blocks.dtypes)["id"]
    keys = [group, "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, links = None, [], []
        for batch in batches:
            for at in range(0, len(batch), 256):
                *named, values = [c.to_pylist() for c in batch.slice(at, 256).columns]
                for row in zip(*named, read(values)):
                    if row[:3] != key:
                        links += link(rows) if len(rows) > 1 else []
                        key, rows = row[:3], []
                    rows.append(row[3:])
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, type_of(kind)) for c in zip(*links)], names=["a", "b"])
                links = []
        links += link(rows) if len(rows) > 1 else []
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(c, type_of(kind)) for c in zip(*links)], names=["a", "b"])

    return (blocks.select(*keys, *columns).repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(run, f"a {kind}, b {kind}"))


def linked_rows(docs: DataFrame, id_column: str, text_column: str, words: int, share: Fraction) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n`` (shingles) and ``component``, the smallest id that links reach.

    The ids must be unique and not null.
    """
    folder = run_folder(docs.sparkSession, "near-duplicates")
    given = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    describe(given, words, share).write.parquet(f"{folder}/sketches")
    sketches = docs.sparkSession.read.parquet(f"{folder}/sketches")

    # Documents with one set are represented by the first of them.
    same = ["n", "set_sum", "set_mix"]
    repeated = narrow(sketches.where("n > 0").groupBy(*same).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("rows"))
                      .where("rows > 1").drop("rows"))
    copies = narrow(sketches.select("id", *same).join(repeated, same).where("id != first").select("id", "first"))
    classes = sketches.where("n > 0").join(copies, "id", "left_anti").select("id", "n", "rarest", "vector")

    # Buckets with the same members need one search only.
    entries = classes.select("id", "n", F.explode("rarest").alias("bucket")).repartition("bucket")
    buckets = (entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("load"),
                                             F.bit_xor(F.xxhash64("id")).alias("who")).where("members > 1")
               .groupBy("members", "load", "who").agg(F.min("bucket").alias("bucket")))
    points = tiled(entries.select("id", "bucket"), buckets, "bucket").join(classes.select("id", "n", "vector"), "id")

    def search(rows: list[tuple]) -> list[tuple]:
        ids, sizes, vectors = zip(*rows)
        return link_block(ids, np.array(sizes), vectors, share)

    def read_vectors(values: list[bytes]) -> list[np.ndarray]:
        return [np.frombuffer(v, np.uint8) for v in values]

    near = component_labels(link_blocks(points, "bucket", ["id", "n", "vector"], search, read_vectors), "a", "b")
    clusters = cut_lineage(near.select(F.col("node").alias("id"), F.col("component").alias("cluster"))
                           .join(sketches.select("id", "n"), "id"))
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("load"))
    texts = given.join(narrow(tiled(clusters.drop("n"), sizes, "cluster")), "id").dropDuplicates(["id", "cluster", "low", "high"])

    def verify(rows: list[tuple]) -> list[tuple]:
        ids, sets = zip(*rows)
        return link_block(ids, np.array([len(s) for s in sets]), [count_vector(s) for s in sets], share,
                          lambda i, j: similar_sets(sets[i], sets[j], share))

    def read_sets(values: list[str]) -> list[np.ndarray]:
        return shingle_sets(values, words)

    linked = cut_lineage(component_labels(link_blocks(texts, "cluster", ["id", "text"], verify, read_sets), "a", "b"))
    named = linked.unionByName(copies.join(linked, F.col("first") == F.col("node"), "left")
                               .select(F.col("id").alias("node"), F.coalesce("component", "first").alias("component")))
    return (sketches.select("id", "n").join(narrow(named).withColumnRenamed("node", "id"), "id", "left")
            .select("id", "n", F.coalesce("component", "id").alias("component")))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                    similarity: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    A set holds the distinct runs of ``words`` words; a shorter text is one
    run. Documents link when the Jaccard similarity of their sets is at least
    ``similarity``, and ``component_id`` is the smallest id that links reach.
    Null texts and texts without words have no shingles and link with nothing.
    Rows with a null id or a shared one are compared like all others; other
    columns are not carried. ``docs`` is read several times and must give the
    same rows each time.
    """
    rows, key = located(docs.select(id_column, text_column), id_column)
    linked = linked_rows(rows, key, text_column, words, Fraction(str(similarity)))
    if key != id_column:  # row numbers rise with the ids, so the first row has the smallest id
        ids = rows.select(key, id_column)
        linked = (linked.join(ids.toDF("component", "first"), "component").join(ids.toDF("id", "own"), "id")
                  .select(F.col("own").alias("id"), "n", F.col("first").alias("component")))
    return linked.toDF(id_column, "n_shingles", "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                         similarity: float = 0.8) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id, with the columns of ``docs``."""
    rows, key = located(docs, id_column)
    linked = linked_rows(rows, key, text_column, words, Fraction(str(similarity)))
    return without(rows, linked.where("id != component").select(F.col("id").alias(key)), key).select(docs.columns)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates(docs, words=4, similarity=0.85)
