"""Benchmark passages in documents, found by shared q-grams and verified by alignment.

An occurrence of an item with at most k edits shares at least n + 1 - q - kq of its n + 1 - q
character q-grams with the item, and its shared q-grams lie within k diagonals (position in
the document less position in the item). So documents are searched in three steps:

1. look up each q-gram of the document in the items' q-grams;
2. count the hits in overlapping bands of diagonals and keep the bands that reach the bound;
3. align the item with the text of each band that is left, in a matrix as wide as the band.

Items are the query set; documents are never shuffled. The items go to the executors in blocks
of bounded size. Documents are read once for each block, so no worker holds more than one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import body, lower_in_place, packed

Q = 12
EDIT_SHARE = 0.05
BLOCK_CHARS = 4_000_000
FOUND = "array<struct<item_id:bigint,start:bigint,stop:bigint,edits:int>>"
PRIME = np.uint64(0x9E3779B97F4A7C15)


def plain(text: str) -> str:
    """Lower case with every blank as a space, at the same length."""
    return lower_in_place(text).replace("\n", " ").replace("\t", " ").replace("\r", " ")


def grams(text: str) -> np.ndarray:
    """A 64-bit hash of the q-gram at every position. Each character is folded to a byte;
    characters that fold alike can only add candidates."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u2")
    folded = (points[::2] ^ (points[::2] >> 8)).astype(np.uint8)
    eights = np.ndarray(max(0, len(folded) - 7), "<u8", folded.tobytes() + b"\0", strides=(1,)).copy()
    return (eights[:8 - Q] * PRIME + eights[Q - 8:]) * PRIME


class Items:
    """The q-gram index of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.items = [(i, plain(t)) for i, t in items if t and len(t) >= Q]
        # The bound must stay positive for a q-gram to point at an occurrence at all.
        length = np.array([len(t) for _, t in self.items], int)
        self.budget = np.minimum((length * edit_share).astype(int), (length - Q) // Q)
        self.needed = length + 1 - Q - self.budget * Q
        each = [grams(t) for _, t in self.items]
        gram = np.concatenate([*each, np.zeros(0, "<u8")])
        order = np.argsort(gram, kind="stable")
        self.gram = gram[order]
        self.item = np.repeat(np.arange(len(each)), [len(g) for g in each])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in each), np.zeros(0, int)])[order]
        bits = min(24, max(16, int(len(gram)).bit_length() + 6))
        self.shift = np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[self.gram >> self.shift] = True

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item_id, start, stop, edits) of the best occurrence of every item in ``text``."""
        text = plain(text)
        own = grams(text)
        at = np.flatnonzero(self.seen.take((own >> self.shift).view(np.int64)))
        low, high = np.searchsorted(self.gram, own[at]), np.searchsorted(self.gram, own[at], "right")
        at, low, n = at[high > low], low[high > low], (high - low)[high > low]
        if not len(at):
            return []
        hit = np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)
        item, diagonal = self.item[hit], np.repeat(at, n) - self.place[hit]
        order = np.lexsort((diagonal, item))
        item, diagonal = item[order], diagonal[order]
        k, best = self.budget[item], {}
        # Bands of 2k + 2 diagonals, twice, k + 1 apart: any k + 1 neighbours lie in one of them.
        for shift in (0, 1):
            band = (diagonal + shift * (k + 1)) // (2 * k + 2)
            first = np.flatnonzero(np.append(True, (item[1:] != item[:-1]) | (band[1:] != band[:-1])))
            count = np.diff(np.append(first, len(item)))
            for f in first[count >= self.needed[item[first]]]:
                i, edits = item[f], self.budget[item[f]]
                left = int(band[f] * (2 * edits + 2) - shift * (edits + 1))
                match = align(self.items[i][1], text, left, int(2 * edits + 1), int(edits))
                if match and (i not in best or match[2] < best[i][2]):
                    best[i] = match
        return [(self.items[i][0], *match) for i, match in best.items()]


def align(pattern: str, text: str, left: int, width: int, k: int) -> tuple[int, int, int] | None:
    """(start, stop, edits) of the best occurrence of ``pattern`` whose alignment stays on the
    diagonals ``left`` to ``left + width``, or None beyond ``k`` edits."""
    whole = text.find(pattern, max(0, left), max(0, left) + len(pattern) + width)
    if whole >= 0:
        return whole, whole + len(pattern), 0
    p, t = (np.frombuffer(x.encode("utf-32-le", "replace"), "<u4") for x in (pattern, text))
    lane = np.arange(width + 1)
    padded = np.full(len(p) + width + 1, 0xFFFFFFFF, np.uint32)
    a, b = max(0, left), min(len(t), left + len(padded))
    padded[a - left:b - left] = t[a:b]
    # In row i, lane d stands for the text up to position left + i + d.
    ends = left + lane
    cost = np.where((ends >= 0) & (ends <= len(t)), 0, len(p) + k + 1)
    origin = ends.copy()
    for i, char in enumerate(p, 1):
        ways = np.stack([cost + (padded[i - 1:i + width] != char), np.append(cost[1:], len(p) + k) + 1])
        pick = ways.argmin(axis=0)
        cost, origin = ways[pick, lane], np.where(pick == 0, origin, np.append(origin[1:], 0))
        # Text characters that the pattern lacks: the cheapest start to the left, plus the way.
        from_left = np.minimum.accumulate(cost - lane)
        source = np.maximum.accumulate(np.where(cost - lane == from_left, lane, 0))
        cost, origin = from_left + lane, origin[source]
    ends = left + len(p) + lane
    cost = np.where((ends >= 0) & (ends <= len(t)), cost, len(p) + k + 1)
    d = int(cost.argmin())
    return (max(0, int(origin[d])), int(ends[d]), int(cost[d])) if cost[d] <= k else None


def _searcher(sent):
    def search(texts: pd.Series) -> pd.Series:
        return texts.map(sent.value.find)

    return search


def searches(benchmark: DataFrame, edit_share: float = EDIT_SHARE, item_col: str = "item_id",
             item_text: str = "text") -> Iterator[Callable[[Column], Column]]:
    """For each block of benchmark items, the function from a text to an array of (item_id, start,
    stop, edits) with one entry for each item of the block in it."""
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield F.pandas_udf(_searcher(benchmark.sparkSession.sparkContext.broadcast(
            Items([tuple(r) for r in part.collect()], edit_share))), FOUND)


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, start, stop, edits): every document that holds a benchmark item with
    at most ``edit_share`` of its characters edited, and the best place of it in code points.

    Case and the kind of blank don't count as edits. Missing and empty texts hold nothing, and
    items under twelve characters are too short to tell a passage from chance. Repeated rows
    and repeated items are reported as often as they occur. Other columns are ignored.
    """
    found = [docs.select(F.col(id_col).alias("doc_id"), F.explode(search(body(text_col))).alias("found"))
             for search in searches(benchmark, edit_share)]
    return reduce(DataFrame.unionAll, found).select("doc_id", "found.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE,
               text_col: str = "text") -> DataFrame:
    """``docs`` without the documents in which ``find_leaks`` finds an item. What one block of items
    leaves is written before the next block is searched."""
    for block, search in enumerate(searches(benchmark, edit_share)):
        rows = packed(materialize(docs, "searched-documents") if block else docs, found=search(body(text_col)))
        docs = rows.where(F.size("found") == 0).select("row.*")
    return docs
