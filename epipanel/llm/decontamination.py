"""Finding benchmark items inside training documents.

Windows of words get SimHash fingerprints. Each benchmark item is indexed by
all of its windows of one size, chosen so that any passage similar enough to
the item holds an unchanged window. Fingerprints are looked up by four 16-bit
blocks: two fingerprints that differ in at most three bits agree in one of
them, so none within that radius is missed. What is found is verified by the
exact weighted Jaccard similarity of word shingles.

Documents are fingerprinted at every fourth word, which suffices because items
are indexed at every word. The corpus is read once and nothing is shuffled;
benchmarks of any size are taken in blocks of a fixed number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import read_table
from .joins import located, without
from .ngram_join import text_batches, type_of
from .shingles import PUNCTUATED, hash_shingles, hash_words

STRIDE, BLOCKS, RADIUS = 4, 4, 3
WINDOWS = (8, 12, 16, 24, 32, 48, 64)
ITEMS_AT_ONCE = 20_000
PRINTS_AT_ONCE = 1 << 14


def window_size(words: int, size: int, similarity: float) -> int:
    """The window for an item of ``words`` words.

    A passage that lacks more than a share of ``1 - similarity`` of the item's
    shingles cannot be similar enough. Each changed word costs ``size`` of them
    (fewer at the edges), so there are few changes and a long unchanged run; the
    window and its alignment fit into that run. Items too short for the
    smallest window are one window as a whole.
    """
    lost = int(max(0, words - size + 1) * (1 - similarity) + 1e-9)  # 20 * (1 - 0.8) is just below 4
    run = (words - min(lost, size - 1)) // (lost // size + 1)
    return max([w for w in WINDOWS if w + STRIDE - 1 <= run], default=words)


def fingerprints(words: np.ndarray, window: int, stride: int) -> np.ndarray:
    """SimHash of every window that begins at a multiple of ``stride``; ``window`` is a multiple of it."""
    count = max(0, (len(words) - window) // stride + 1)
    prints, wide = np.zeros(count, np.uint64), window // stride
    for at in range(0, count, PRINTS_AT_ONCE):  # in parts, as every word takes hundreds of bytes here
        end = min(at + PRINTS_AT_ONCE, count)
        used = words[at * stride:(end - 1) * stride + window]
        bits = np.unpackbits(used.view(np.uint8).reshape(-1, 8), axis=1)
        steps = reduce(np.add, [bits[k::stride] for k in range(stride)])  # at most 4 per bit
        sums = np.zeros((len(steps) + 1, 64), np.int32)
        np.cumsum(steps, axis=0, out=sums[1:])
        prints[at:end] = np.packbits(sums[wide:] - sums[:-wide] > window // 2, axis=1).view(np.uint64).ravel()
    return prints


class FingerprintIndex:
    """Finds all stored fingerprints within ``RADIUS`` bits of a query, through blocks of 16 bits."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        self.blocks = []
        for b in range(BLOCKS):
            values = (prints >> np.uint64(16 * b)).astype(np.uint16)
            order = np.argsort(values, kind="stable")
            starts = np.searchsorted(values[order], np.arange(65537))
            self.blocks.append((order, starts[:-1], np.diff(starts)))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of matching queries and stored fingerprints, each pair once or more."""
        found = []
        for b, (order, starts, counts) in enumerate(self.blocks):
            values = (queries >> np.uint64(16 * b)).astype(np.uint16)
            hit = np.flatnonzero(counts[values])
            many = counts[values[hit]]
            query = np.repeat(hit, many)
            place = np.arange(len(query)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(starts[values[hit]], many)
            stored = order[place]
            near = np.bitwise_count(queries[query] ^ self.prints[stored]) <= RADIUS
            found.append((query[near], stored[near]))
        return tuple(np.concatenate(x) for x in zip(*found))


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Jaccard similarity of two bags: shared weight by total weight."""
    both = sum(min(n, b[x]) for x, n in a.items() if x in b)
    return both / max(1, a.total() + b.total() - both)


def item_index(texts: list[str | None], size: int, similarity: float) -> tuple[list, dict]:
    """Shingle bags of the items, and by window size and stride the index with each stored window's item and offset."""
    words, bounds = hash_words([(t or "").lower() for t in texts], PUNCTUATED)
    bags, windows = [], {}
    for item, (a, b) in enumerate(zip(bounds, bounds[1:])):
        own = words[a:b]
        bags.append((len(own), Counter(hash_shingles(own, size).tolist()) if len(own) else Counter()))
        if len(own):
            window = window_size(len(own), size, similarity)
            stride = STRIDE if window < len(own) else 1
            prints = fingerprints(own, window, 1)
            windows.setdefault((window, stride), []).append((prints, np.full(len(prints), item), np.arange(len(prints))))
    indexed = {}
    for key, parts in windows.items():
        prints, items, offsets = (np.concatenate(x) for x in zip(*parts))
        indexed[key] = FingerprintIndex(prints), items, offsets
    return bags, indexed


def find_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_id: str = "item_id", item_text: str = "text", words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document and benchmark item found in it: both ids, ``similarity`` and ``start_word``.

    Words are compared without case and ASCII punctuation. A passage as long as
    the item counts as found if the weighted similarity of its ``words``-word
    shingles is at least ``similarity``; the best passage is returned. Null and
    empty documents and items are never found, nor is an item shorter than one
    shingle unless all of its words occur in order.
    """
    known = items.select(item_id, item_text).where(F.col(item_text).isNotNull())
    blocks = max(1, -(-known.count() // ITEMS_AT_ONCE))
    kinds = dict(docs.dtypes)[id_column], dict(items.dtypes)[item_id]
    schema = f"`{id_column}` {kinds[0]}, `{item_id}` {kinds[1]}, similarity double, start_word long"
    given = docs.select(id_column, text_column)

    def found_in(block: int) -> DataFrame:
        rows = known.where(F.pmod(F.xxhash64(item_id, item_text), F.lit(blocks)) == block).collect()  # one block of items
        names = [r[0] for r in rows]
        held = docs.sparkSession.sparkContext.broadcast([r[1] for r in rows])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bags, indexed = item_index(held.value, words, similarity)
            for ids, texts in text_batches(batches, 2_000_000):
                hashes, bounds = hash_words([(t or "").lower() for t in texts], PUNCTUATED)
                spans: set[tuple[int, int, int]] = set()
                for (window, stride), (stored, owners, offsets) in indexed.items():
                    at, which = stored.search(fingerprints(hashes, window, stride))
                    begin = at * stride
                    doc = np.searchsorted(bounds, begin, side="right") - 1
                    start = np.maximum(begin - offsets[which], bounds[doc])
                    spans.update(zip(doc.tolist(), owners[which].tolist(), start.tolist()))
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for doc, item, start in spans:
                    length, bag = bags[item]
                    passage = hashes[start:min(start + length, bounds[doc + 1])]
                    score = weighted_similarity(Counter(hash_shingles(passage, words).tolist()), bag)
                    if score >= similarity:
                        best[doc, item] = max(best.get((doc, item), (0.0, 0)), (score, int(bounds[doc]) - start))
                if best:
                    rows = [(ids[d], names[i], score, -place) for (d, i), (score, place) in best.items()]
                    types = [type_of(kinds[0]), type_of(kinds[1]), pa.float64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                     names=[id_column, item_id, "similarity", "start_word"])

        return given.mapInArrow(search, schema)

    return reduce(DataFrame.unionByName, [found_in(b) for b in range(blocks)])


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns."""
    rows, key = located(docs, "doc_id")
    return without(rows, find_items(rows, items, key), key).select(docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, the similarity and where the passage begins."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
