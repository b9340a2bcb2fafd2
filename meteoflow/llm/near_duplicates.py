"""Groups of near-duplicate documents by probability-weighted MinHash.

A document is a set of five-word shingles, weighted by 1 + ln(occurrences). Two documents
are linked when the probability Jaccard similarity of their weights is 0.8 or more, and
documents that links connect form a class.

1. Equal texts are one node; only its 128-bit hash travels.
2. Every shingle of a node sends exponential arrivals at the rate of its weight to random
   registers. A register keeps the shingle that arrived first, which two nodes share with
   a probability equal to their similarity. Arrivals stop once the last register is filled.
3. Registers are cut into bands. In each bucket of nodes with an equal band every node is
   compared with one leader, so the pairs grow with the members and not their square.
4. The comparison is exact. Nodes that a bucket holds together but that links have not
   connected yet are then compared with each other where they can still be similar enough:
   they have one of their rarest shingles in common, and small bit maps of all their shingles
   don't differ too much. Both tests are bounds, so no link inside a bucket is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import BLANKS, body, packed
from .components import components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 6
SLICE_WORDS = 100_000
SLOTS = 1 << 18
MAP_BITS = 512
STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(words: np.ndarray, lengths: np.ndarray, k: int = SHINGLE_WORDS):
    """Distinct shingles of many documents at once, as (document, shingle, weight) arrays
    in document order. ``words`` holds the word hashes of all documents one after the
    other. A document of fewer than ``k`` words is one shingle."""
    padded = np.maximum(lengths, k)
    start, first = np.cumsum(padded) - padded, np.cumsum(lengths) - lengths
    flat = np.zeros(int(padded.sum()), np.uint64)
    flat[np.arange(len(words)) + np.repeat(start - first, lengths)] = words.view(np.uint32).astype(np.uint64) + np.uint64(1)
    rolled = np.zeros(max(0, len(flat) - k + 1), np.uint64)
    for j in range(k):
        rolled = rolled * STEP + flat[j:len(rolled) + j]
    counts = padded - k + 1
    doc = np.repeat(np.arange(len(lengths)), counts)
    at = np.arange(int(counts.sum())) + np.repeat(start - (np.cumsum(counts) - counts), counts)
    shingle = _mix(rolled[at])
    order = np.lexsort((shingle, doc))
    doc, shingle = doc[order], shingle[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (shingle[1:] != shingle[:-1])
    at = np.flatnonzero(new)
    return doc[at], shingle[at], 1 + np.log(np.diff(np.append(at, len(doc))))


def registers(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, docs: int,
              m: int) -> np.ndarray:
    """The (docs, m) shingles that reached each register first. A shingle keeps sending
    until its clock passes the time at which its document's last register was filled."""
    times, first = np.full(docs * m, np.inf), np.zeros(docs * m, np.uint64)
    clock, sent, burst = np.zeros(len(doc)), 0, 1
    while len(doc):
        number = np.arange(sent + 1, sent + burst + 1).astype(np.uint64) * STEP
        drawn = _mix(shingle[:, None] + number)
        gaps = -np.log(((drawn >> np.uint64(12)).astype(float) + 0.5) / 2.0**52) / weight[:, None]
        arrival = clock[:, None] + np.cumsum(gaps, axis=1)
        slot = doc[:, None] * m + (_mix(drawn) % np.uint64(m)).astype(np.int64)
        np.minimum.at(times, slot.ravel(), arrival.ravel())
        at, nth = np.nonzero(times[slot] == arrival)
        first[slot[at, nth]] = shingle[at]
        on = arrival[:, -1] <= times.reshape(docs, m).max(axis=1)[doc]
        doc, shingle, weight, clock = doc[on], shingle[on], weight[on], arrival[on, -1]
        sent, burst = sent + burst, min(max(1, sent + burst), 64)
    return first.reshape(docs, m)


def band_keys(first: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key for each band of registers."""
    key = np.arange(bands, dtype=np.uint64) * STEP + np.zeros((len(first), 1), np.uint64)
    for r in range(rows):
        key = _mix(key + first[:, r * bands:(r + 1) * bands])
    return key.view(np.int64)


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Values and lengths of an Arrow column of integer lists."""
    ends = column.offsets.to_numpy()
    return column.values.to_numpy()[ends[0]:ends[-1]], np.diff(ends).astype(np.int64)


def _slices(lengths: np.ndarray):
    """Runs of documents with about ``SLICE_WORDS`` words, or one longer document."""
    part = np.cumsum(lengths) // SLICE_WORDS
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=part[-1] + 1 if len(part) else -1))
    return zip(edges[:-1], edges[1:])


def _banded(batches):
    for nodes, *found in _sliced(batches):
        keys = band_keys(registers(*found, len(nodes), BANDS * ROWS))
        yield pa.RecordBatch.from_arrays(
            [nodes, pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())],
            ["node", "keys"])


def similarity(a: np.ndarray, x: np.ndarray, b: np.ndarray, y: np.ndarray) -> float:
    """Probability Jaccard similarity of two weighted sets: distinct elements ``a`` with
    weights ``x`` and ``b`` with ``y``. It doesn't change when all weights of a set are
    multiplied by the same number; with equal weights it is the Jaccard similarity."""
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    p, q = x[i], y[j]
    ratio = p / q
    only_a, only_b = x.sum() - p.sum(), y.sum() - q.sum()
    return float(sum(p[ratio == r].sum() / (only_a + r * only_b + np.maximum(p, r * q).sum())
                     for r in np.unique(ratio)))


def _linked(batches):
    for batch in batches:
        pairs = [_lists(batch.column(name)) for name in ("words_a", "words_b")]
        ends = [np.append(0, np.cumsum(lengths)) for _, lengths in pairs]
        for a, b in _slices(pairs[0][1] + pairs[1][1]):
            sides = []
            for (words, lengths), end in zip(pairs, ends):
                doc, shingle, weight = shingles(words[end[a]:end[b]], lengths[a:b])
                cuts = np.searchsorted(doc, np.arange(b - a + 1))
                sides.append([(shingle[i:j], weight[i:j]) for i, j in zip(cuts, cuts[1:])])
            keep = [similarity(*x, *y) >= SIMILARITY for x, y in zip(*sides)]
            yield pa.RecordBatch.from_arrays([batch.column("a")[a:b], batch.column("b")[a:b]],
                                             ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _sliced(batches):
    """(nodes, documents, shingles, weights) of slices of the texts."""
    for batch in batches:
        words, lengths = _lists(batch.column("words"))
        ends = np.append(0, np.cumsum(lengths))
        for a, b in _slices(lengths):
            yield batch.column("node")[a:b], *shingles(words[ends[a]:ends[b]], lengths[a:b])


def _slot_counts(batches):
    counts = np.zeros(SLOTS, np.int64)
    for _, _, shingle, _ in _sliced(batches):
        counts += np.bincount((shingle % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
    slot = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(counts[slot])], ["slot", "n"])


def rarest(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, counts: np.ndarray):
    """(document, shingle, before) of the rarest shingles of each document, taken until they make up
    more than 1 - ``SIMILARITY`` of its weight, but for those that no other document has. ``before``
    is the share of the document's weight that rarer shingles have.

    If documents have the shares u and v of their weight to themselves, their similarity is at most
    (1 - u)(1 - v) / (1 - uv). The shares before the rarest shingle that they have in common are no
    larger than u and v, so in similar documents they keep this bound too (``CAN_BE_SIMILAR``). Any
    order does that holds for all documents; ``counts`` by hash slot put rare shingles first.
    """
    n = counts[(shingle % np.uint64(SLOTS)).astype(np.int64)]
    order = np.lexsort((shingle, n, doc))
    doc, shingle, weight, n = doc[order], shingle[order], weight[order], n[order]
    sums = np.bincount(doc, weight)
    before = (np.cumsum(weight) - weight - (np.cumsum(sums) - sums)[doc]) / sums[doc]
    keep = (before <= 1 - SIMILARITY + 1e-6) & (n > 1)
    return doc[keep], shingle[keep], before[keep]


def odd_bits(doc: np.ndarray, shingle: np.ndarray, docs: int) -> np.ndarray:
    """A map of ``MAP_BITS`` bits for each document, as rows of 64-bit integers. A bit tells whether
    an odd number of the document's shingles fall on it, so two maps differ in no more bits than
    their documents have shingles that the other one lacks."""
    bit = (shingle >> np.uint64(40)).astype(np.int64) % MAP_BITS
    odd = np.bincount(doc * MAP_BITS + bit, minlength=docs * MAP_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(docs, MAP_BITS), axis=1).view(np.int64)


def _rarest(sent):
    def find(batches):
        for nodes, doc, shingle, weight in _sliced(batches):
            maps, sums = odd_bits(doc, shingle, len(nodes)), np.bincount(doc, weight)
            doc, shingle, before = rarest(doc, shingle, weight, sent.value)
            ends = np.arange(len(doc) + 1, dtype=np.int32) * maps.shape[1]
            yield pa.RecordBatch.from_arrays(
                [nodes.take(pa.array(doc)), pa.array(shingle.view(np.int64)), pa.array(before),
                 pa.array(sums[doc]), pa.ListArray.from_arrays(ends, maps[doc].ravel())],
                ["node", "shingle", "before", "weight", "bits"])

    return find


# A shingle weighs 1 or more. Documents whose own shingles weigh h together are at most as similar
# as if each had h / 2 and both weighed as much as the heavier one.
CAN_BE_SIMILAR = f"""
    (1 - before) * (1 - other_before) >= {SIMILARITY} * (1 - before * other_before) - 1e-6
    AND {" + ".join(f"bit_count(bits[{i}] ^ other_bits[{i}])" for i in range(MAP_BITS // 64))}
        <= {2 * (1 - SIMILARITY) / (1 + SIMILARITY)} * greatest(weight, other_weight) + 1e-6"""


def _apart(torn: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of the nodes in ``torn`` (node, root) with different roots that have one of their
    rarest shingles in common and can be similar enough."""
    texts = texts.join(torn.select("node"), "node", "left_semi").select("node", "words")
    slots = texts.mapInArrow(_slot_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[slots["slot"].to_numpy()] = slots["n"].to_numpy()
    sent = torn.sparkSession.sparkContext.broadcast(counts)
    rare = materialize(texts.mapInArrow(_rarest(sent), "node binary, shingle long, before double, weight double, bits array<long>")
                       .join(torn, "node"), "near-duplicate-rare")
    # Most nodes with a shingle may belong to one class. They meet the others, but not each other.
    mixed = (rare.groupBy("shingle", "root").agg(F.count("*").alias("n")).groupBy("shingle")
             .agg(F.count("*").alias("roots"), F.max(F.struct("n", "root"))["root"].alias("main")).where("roots > 1"))
    rare = materialize(rare.join(mixed.select("shingle", "main"), "shingle"), "near-duplicate-rare")
    others = rare.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "root", "before", "weight", "bits")])
    pairs = (rare.where("root != main").join(others, "shingle")
             .where("root < other_root OR other_root = main").where("root != other_root").where(CAN_BE_SIMILAR))
    return pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose documents are similar enough."""
    sides = (pairs.join(texts.select(F.col("node").alias("a"), F.col("words").alias("words_a")), "a")
             .join(texts.select(F.col("node").alias("b"), F.col("words").alias("words_b")), "b"))
    return sides.select("a", "b", "words_a", "words_b").mapInArrow(_linked, "a binary, b binary")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each near-duplicate class: that with the smallest id, and of
    several texts with this id that with the smallest hash. Rows without an id come last."""
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "node")
    firsts = (_rooted(docs, id_col, text_col).groupBy("root").agg(F.min(order).alias("first"))
              .select(F.col("first.doc_id").alias("_first_id"), F.col("first.node").alias("_first_node")))
    return (packed(docs, doc_id=F.col(id_col), node=_node(text_col))
            .join(firsts, F.col("doc_id").eqNullSafe(F.col("_first_id")) & (F.col("node") == F.col("_first_node")), "left_semi")
            .dropDuplicates(["doc_id", "node"]).select("row.*"))


def classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, class_id, is_first): the near-duplicate class of every row of ``docs``.

    ``class_id`` is the smallest id in the class, ``is_first`` marks the rows with that id.
    Words are runs of non-blanks in lower case. Missing and empty texts are equal texts.
    Rows that repeat an id keep their own texts' classes. Other columns are ignored.
    """
    rows = _rooted(docs, id_col, text_col)
    firsts = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rows.join(materialize(firsts, "near-duplicate-classes"), "root").select(
        "doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("is_first"))


def _node(text_col: str) -> Column:
    return F.unhex(F.md5(body(text_col)))


def _rooted(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, node, root): every row of ``docs`` with the hash of its text and that of its class."""
    text, node = body(text_col), _node(text_col).alias("node")
    words = F.transform(F.split(F.btrim(F.lower(text), F.lit(BLANKS)), r"\s+"),
                        lambda w: F.hash(w)).alias("words")
    banded = materialize(docs.select(node, words).mapInArrow(_banded, "node binary, keys array<long>")
                         .groupBy("node").agg(F.first("keys").alias("keys")), "near-duplicate-bands")

    held = banded.select("node", F.explode("keys").alias("key"))
    buckets = held.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    # Grouped tables are written before they meet their own rows again: a join of two plain
    # shuffles is one in which Spark can split a hot key over many tasks.
    members = materialize(held.join(materialize(buckets, "near-duplicate-sizes"), "key"), "near-duplicate-buckets")
    # The node that meets the most others lies nearest to the middle of its copies.
    met = materialize(members.groupBy("node").agg(F.sum("size").alias("met")), "near-duplicate-met")
    leaders = members.join(met, "node").groupBy("key").agg(F.max(F.struct("met", "node"))["node"].alias("leader"))
    members = materialize(members.join(materialize(leaders, "near-duplicate-leaders"), "key")
                          .select("key", "node", "leader"), "near-duplicate-buckets")
    texts = materialize(docs.select(node, words).join(members.select("node").distinct(), "node", "left_semi")
                        .groupBy("node").agg(F.first("words").alias("words")), "near-duplicate-texts")

    led = members.where("node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    links = materialize(_verified(led, texts), "near-duplicate-links")
    roots = materialize(components(links), "near-duplicate-roots")

    placed = (members.join(roots, "node", "left")
              .select("key", "node", F.coalesce("root", "node").alias("root")))
    torn = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    torn = materialize(placed.join(torn.select("key"), "key", "left_semi").select("node", "root").distinct(),
                       "near-duplicate-torn")
    more = materialize(_verified(_apart(torn, texts), texts), "near-duplicate-links")
    if not more.isEmpty():
        roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(more))

    return docs.select(F.col(id_col).alias("doc_id"), node).join(roots, "node", "left").select(
        "doc_id", "node", F.coalesce("root", "node").alias("root"))
