"""Packing tokenised documents into training windows of a fixed length.

Documents longer than a window are first cut into full windows. The rest are
placed by best-fit decreasing: longest first, each into the open window with
the least room that still holds it, found in a segment tree indexed by
remaining capacity. Windows that would still be padded are opened again and
their pieces cut anew, so almost no padding is left.

Each task packs the documents of its own partition in bounded batches. Nothing
is shuffled, and a repeated task gives the same windows again.
"""

from __future__ import annotations

import os
import re
from array import array
from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import read_table
from .ngram_join import text_rows

# How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
# White space that the tokenizer may fail on if it is split off by pattern.
LONG_BLANKS = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}")
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def load_encoding(path: str, special: dict[str, int] = SPECIAL):
    """The byte-level encoding in a file of ranks (a base64 token and its id on each line), with its ``special`` tokens."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding, text: str) -> list[int]:
    """The ids of a text; special tokens in it become their own id.

    A very long run of white space is merged as the one piece that the pattern
    would make of it: all of the run but the blank before the next word.
    """
    ids, at = [], 0
    for blanks in LONG_BLANKS.finditer(text) if len(text) >= 100_000 else ():
        alone = blanks.end() == len(text) or text.startswith(tuple(encoding.special_tokens_set), blanks.end())
        end = blanks.end() if alone else blanks.end() - 1
        ids += encoding.encode(text[at:blanks.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[blanks.start():end])
        at = end
    return ids + encoding.encode(text[at:], allowed_special="all")


class CapacityTree:
    """Open windows by remaining capacity, in a segment tree that knows which capacities are in use."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [0] * (2 * self.leaves)
        self.windows: dict[int, list[int]] = defaultdict(list)

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.used[node] += by
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of at least ``length``."""
        node = length + self.leaves
        if not self.used[node]:
            while node > 1 and (node & 1 or not self.used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.windows[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Windows as lists of item numbers; every length is between 1 and ``capacity``."""
    tree, windows = CapacityTree(capacity), []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        if (found := tree.take_tightest(lengths[item])) is None:
            found = capacity, len(windows)
            windows.append([])
        room, window = found
        windows[window].append(item)
        if room > lengths[item]:
            tree.add(room - lengths[item], window)
    return windows


def cut_lengths(total: int, capacity: int) -> list[int]:
    """Window lengths for ``total`` tokens: full ones, then powers of two, which need no padding."""
    return [capacity] * (total // capacity) + [1 << b for b in reversed(range(capacity.bit_length()))
                                               if (total % capacity) >> b & 1]


def pack_pieces(pieces: list[tuple[int, int, int]], capacity: int, slack: int) -> list[list[tuple[int, int, int]]]:
    """Windows of (document, start, length) pieces.

    A window that would be padded by more than ``slack`` tokens (none is if
    its length is a power of two) is opened again, and the pieces of all such
    windows are cut into windows that need no padding.
    """
    packed, loose = [], []
    for window in best_fit_decreasing([p[2] for p in pieces], capacity):
        filled = sum(pieces[i][2] for i in window)
        fits = capacity - filled <= slack or not filled & (filled - 1)
        (packed.append if fits else loose.extend)([pieces[i] for i in window])
    lengths = iter(cut_lengths(sum(p[2] for p in loose), capacity))
    room = 0
    for doc, start, length in loose:
        while length:
            if not room:
                room = next(lengths)
                packed.append([])
            part = min(room, length)
            packed[-1].append((doc, start, part))
            start, length, room = start + part, length - part, room - part
    return packed


def pack_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = 1024, end_id: int = 0, slack: int = 8, batch_tokens: int = 2_000_000) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in its window, and its token ids.

    A document is its token ids and then ``end_id``; null and empty texts are
    that id alone. The name of a special token in a text becomes that token. ``ids`` holds the piece's ids as little-endian unsigned
    32-bit integers. ``sequence_id`` names the window, ``offset`` is the
    piece's place in it. Other columns of ``docs`` are not carried. Repeated
    rows are packed as documents of their own; an empty table gives none.
    ``batch_tokens`` bounds what a task holds while it packs.
    """
    kind = docs.schema[id_column].dataType
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple[object, bytes]] = []
        tokens = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, tokens
            rows: list[tuple] = []
            windows, rest = [], []
            for doc, (_, ids) in enumerate(held):
                count = len(ids) // 4
                full = count - count % capacity
                windows += [[(doc, at, capacity)] for at in range(0, full, capacity)]
                if count > full:
                    rest.append((doc, full, count - full))
            for window in windows + pack_pieces(rest, capacity, slack):
                offset = 0
                for doc, start, length in window:
                    name, ids = held[doc]
                    rows.append((name, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, sequence, offset))
                    offset += length
                sequence += 1
            held.clear()
            tokens = 0
            for at in range(0, len(rows), 4096):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows[at:at + 4096]), types)], names=names)

        names = [id_column, *[c.split()[0] for c in PIECES.split(", ")]]
        types = None
        for batch in batches:
            types = types or [batch.schema.field(0).type, *[pa.binary() if n == "ids" else pa.int64() for n in names[1:]]]
            for name, text in text_rows(batch):
                ids = encode(encoding, text or "")
                held.append((name, array("I", ids).tobytes() + end))
                tokens += len(ids) + 1
                if tokens >= batch_tokens:
                    yield from flush()
        if held:
            yield from flush()

    return docs.select(id_column, text_column).mapInArrow(pack, f"`{id_column}` {kind.simpleString()}, {PIECES}")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into windows of 1024 tokens; per piece its place and the checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = pack_documents(read_table(spark, tables_dir, "documents"), path)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
