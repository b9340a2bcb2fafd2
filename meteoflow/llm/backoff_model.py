"""Log-probabilities of documents under a backoff n-gram model, read as an automaton.

The model is counted on the training documents. Every word has a smoothed probability of
its own, and every longer n-gram that occurs ``LEAST`` times is kept, whatever the size of
the corpus. A kept n-gram is a state. An arc leads from a state over a word to the longest
kept n-gram that ends there. Where a state has no arc for a word, its failure arc drops the
oldest word of the history at the price of the backoff weight.

The tables of words and n-grams grow with the corpus and stay distributed. Only those that make
up a given share of all tokens, so a bounded number, go to the executors as an automaton. A
document is read once from left to right, and the walk adds up the log-probabilities. What the
complete model would add for a word or n-gram beyond the automaton is a fixed amount, wherever
it stands. The amounts of common n-grams, again those above a given share, stand in a sorted array
beside the automaton. All others come out with the sum, meet the tables in a join, and are added to
it: the score is that of the complete model.
"""

from __future__ import annotations

from collections import Counter
from hashlib import blake2b
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import body

END = b"\n"
ORDER = 3
WORD_SHARE, GRAM_SHARE = 1e-6, 1e-5
# At most a million n-grams of each length can have this share, so 16 MB of keys and amounts.
COMMON_SHARE = 1e-6
LEAST = 4
DISCOUNT = 0.75
FLUSH = 500_000
MAP_BITS = 27
PRIMES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)


def tokens(text: str) -> list[bytes]:
    """Words with A-Z in lower case, then the end of the text. ``bytes`` lowers and splits
    by ASCII rules alone."""
    return [*text.encode("utf-8", "surrogatepass").lower().split(), END]


def _word_counts(batches):
    counts: Counter = Counter()
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def flushed():
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()),
                                           pa.array(counts.values(), pa.int64())], schema=schema)

    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(tokens(text))
            if len(counts) > FLUSH:
                yield flushed()
                counts.clear()
    yield flushed()


class Keys(dict):
    """The 64-bit key of every word, remembered for the next time."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > FLUSH:
            self.clear()
        key = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little", signed=True)
        return key

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


END_KEY = Keys()[END]


def _joined(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """The keys of n-grams from those of the n-grams without their last and first word."""
    mixed = head.view(np.uint64) * PRIMES[0] + (tail.view(np.uint64) ^ PRIMES[1]) * PRIMES[2]
    mixed ^= mixed >> np.uint64(32)
    mixed *= PRIMES[1]
    return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def _with_word_keys(batches):
    for batch in batches:
        keys = Keys().of(batch.column("word").to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(keys), batch.column("n")], ["word", "key", "n"])


def _with_gram_keys(batches):
    for batch in batches:
        head, tail = (batch.column(c).to_numpy() for c in ("head", "tail"))
        yield pa.RecordBatch.from_arrays([pa.array(_joined(head, tail)), *batch.columns], ["key", "head", "tail", "n"])


def key_map(keys: DataFrame) -> np.ndarray:
    """A bit map of the column ``key``. Keys without their bit are not in the table; the others
    may be. Its size is fixed, so in a large corpus it only spares fewer rows."""
    slot = F.shiftrightunsigned("key", 64 - MAP_BITS)
    parts = (keys.groupBy(F.shiftright(slot, 15).alias("part"))
             .agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")).collect())
    bits = np.zeros((1 << (MAP_BITS - 15), 1 << 12), np.uint8)
    for r in parts:
        bits[r["part"]] = np.frombuffer(r["bits"], np.uint8)
    return bits.ravel()


def _mapped(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = (keys.view(np.uint64) >> np.uint64(64 - MAP_BITS)).view(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _places(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``keys`` stand in the sorted ``table``, and which of them do."""
    place = np.searchsorted(table, keys)
    there = place < len(table)
    there[there] = table[place[there]] == keys[there]
    return place, there


def _gram_counter(sent):
    """Counts the n-grams one word longer than the last of the maps of kept ones. An n-gram can
    only occur often enough when both n-grams within it do."""
    def count(batches):
        maps, keys = sent.value, Keys()

        def flushed(seen):
            now = state = np.concatenate(seen)
            can = _mapped(maps[0], now)
            for length, bits in enumerate(maps, 1):
                if length > 1:
                    state = _joined(state[:-1], state[1:])
                    can &= _mapped(bits, state)
                # Nothing follows the end of a text.
                can = can[:-1] & can[1:] & (now[length - 1:-1] != END_KEY)
            at = np.flatnonzero(can)
            head, tail = state[at], state[at + 1]
            _, first, n = np.unique(_joined(head, tail), return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(head[first]), pa.array(tail[first]), pa.array(n)], ["head", "tail", "n"])

        seen, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                seen.append(keys.of(tokens(text.as_py())))
                size += len(seen[-1])
                if size > 4 * FLUSH:
                    yield flushed(seen)
                    seen, size = [], 0
        # An n-gram is no longer than the texts together.
        if size > len(maps):
            yield flushed(seen)

    return count


class Automaton:
    """States, arcs and failure arcs of the kept n-grams. State 0 has no history.

    ``words`` maps a word to its number, ``counts`` has their counts, and each further level
    has the sorted codes (number of the shorter n-gram * words + last word) and counts.
    """

    def __init__(self, words: dict[bytes, int], counts: list[int], longer: list[tuple[list[int], list[int]]],
                 total: int, distinct: int):
        self.words, self.width = words, max(1, len(words))
        self.floor = total + 0.5 * (distinct + 1)
        self.single = [log10((c + 0.5) / self.floor) for c in counts]
        self.arcs = {w: (w + 1, p) for w, p in enumerate(self.single)}
        self.fail, self.price = [0] * (len(words) + 1), [0.0] * (len(words) + 1)
        level, shorter = {w: w + 1 for w in range(len(words))}, counts
        for codes, ns in longer:
            mass, lower, built = Counter(), Counter(), {}
            for number, (code, n) in enumerate(zip(codes, ns)):
                history, word = divmod(code, self.width)
                state = level[history]
                suffix, p = self.arcs[self.fail[state] * self.width + word]
                chance = (n - DISCOUNT) / shorter[history]
                mass[state] += chance
                lower[state] += 10 ** p
                built[state * self.width + word] = (len(self.fail), log10(chance))
                self.fail.append(suffix)
                self.price.append(0.0)
            for state, kept in mass.items():
                self.price[state] = log10(max(1e-9, 1 - kept) / max(1e-9, 1 - lower[state]))
            first = len(self.fail) - len(codes)
            self.arcs |= built
            level, shorter = {k: first + k for k in range(len(codes))}, ns

    def read(self, seen: list[bytes]) -> tuple[float, float, list[bytes]]:
        """The log-probability of the tokens ``seen`` as single words and by the walk, both
        without the words that the automaton doesn't know, and these words."""
        get, arcs, fail, price, width, single = (self.words.get, self.arcs.get, self.fail, self.price,
                                                 self.width, self.single)
        state, alone, walked, rare = 0, 0.0, 0.0, []
        for token in seen:
            word = get(token)
            if word is None:
                rare.append(token)
                while state:
                    walked += price[state]
                    state = fail[state]
                continue
            alone += single[word]
            arc = arcs(state * width + word)
            while arc is None:
                walked += price[state]
                state = fail[state]
                arc = arcs(state * width + word)
            state = arc[0]
            walked += arc[1]
        return alone, walked, rare


SUMS = ("n_tokens", "n_known", "alone", "walked", "copies")
READ = "doc_id long, text_hash long, key long, n long, n_tokens long, n_known long, alone double, walked double, copies long"


def _reader(sent, order: int):
    """Reads documents into a row of sums for each, and a row for each word and n-gram that is neither
    in the automaton nor common."""
    def read(batches):
        (model, common, gains, beyond), keys = sent.value, Keys()
        unseen = log10(0.5 / model.floor)

        def flushed(docs, seen, rare):
            ids, *rest = zip(*docs)
            ids, (marks, *sums) = pa.array(ids, pa.int64()), (np.array(c) for c in rest)
            now = state = np.concatenate(seen)
            own, follows = np.repeat(np.arange(len(seen)), [len(s) for s in seen]), np.full(len(now), True)
            places, found = [np.repeat(np.arange(len(rare)), [len(r) for r in rare])], [np.concatenate(rare)]
            for length in range(1, min(order, len(now))):
                follows = follows[:-1] & (now[length - 1:-1] != END_KEY)
                state = _joined(state[:-1], state[1:])
                at = np.flatnonzero(follows & _mapped(beyond, state))
                place, there = _places(common, state[at])
                sums[SUMS.index("walked")] += np.bincount(own[at[there]], gains[place[there]], len(seen))
                at = at[~there]
                places.append(own[at])
                found.append(state[at])
            more = (pa.table({"place": np.concatenate(places), "key": np.concatenate(found)})
                    .group_by(["place", "key"], use_threads=False).aggregate([([], "count_all")]))
            place, none = more["place"].to_numpy(), np.zeros(len(more), np.int64)
            # The row of sums looks nothing up; the hash as its key deals these rows evenly.
            columns = [(marks, marks[place]), (marks, more["key"].to_numpy()),
                       (np.zeros(len(ids), np.int64), more["count_all"].to_numpy()), *((s, none.astype(s.dtype)) for s in sums)]
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays([ids, ids.take(pa.array(place))]), *(pa.array(np.concatenate(c)) for c in columns)],
                ["doc_id", "text_hash", "key", "n", *SUMS])

        docs, seen, rare, size = [], [], [], 0
        for batch in batches:
            for doc, mark, text in zip(*batch.columns):
                words = tokens(text.as_py())
                alone, walked, unknown = model.read(words)
                extra = len(unknown) * unseen
                docs.append((doc.as_py(), mark.as_py(), len(words), len(words) - len(unknown), alone + extra, walked + extra, 1))
                seen.append(keys.of(words))
                rare.append(keys.of(unknown))
                size += len(words)
                if size > FLUSH:
                    yield flushed(docs, seen, rare)
                    docs, seen, rare, size = [], [], [], 0
        if docs:
            yield flushed(docs, seen, rare)

    return read


def _level(counts: DataFrame, shorter: DataFrame) -> DataFrame:
    """(key, head, tail, n, p, lower) of n-grams: the log-probability ``p`` of the last word after
    the others, and ``lower``, that after one word less."""
    heads = shorter.select(F.col("key").alias("head"), F.col("n").alias("head_n"))
    tails = shorter.select(F.col("key").alias("tail"), F.col("p").alias("lower"))
    return counts.join(heads, "head").join(tails, "tail").select(
        "key", "head", "tail", "n", F.log10((F.col("n") - DISCOUNT) / F.col("head_n")).alias("p"), "lower")


def _prices(level: DataFrame) -> DataFrame:
    """(key, price): the log of the backoff weight of every history in ``level``."""
    def left(p: str) -> Column:
        return F.greatest(F.lit(1e-9), 1 - F.sum(F.pow(F.lit(10.0), p)))

    return level.groupBy(F.col("head").alias("key")).agg(F.log10(left("p") / left("lower")).alias("price"))


def fit(texts: DataFrame, order: int = ORDER) -> tuple[DataFrame, tuple, int]:
    """The model of ``texts`` (one column): a table (key, known, base, gain) of what words and
    rare n-grams add to a score; the automaton with the keys of all common n-grams, what those beyond it
    add, and a map of those beyond; and the number of tokens."""
    spark = texts.sparkSession
    vocabulary = materialize(texts.mapInArrow(_word_counts, "word binary, n long")
                             .groupBy("word").agg(F.sum("n").alias("n"))
                             .mapInArrow(_with_word_keys, "word binary, key long, n long"), "model-words")
    size = vocabulary.agg(F.sum("n").alias("total"), F.count("*").alias("distinct")).first()
    total, distinct = size["total"] or 0, size["distinct"]
    single = F.log10((F.col("n") + 0.5) / F.lit(total + 0.5 * (distinct + 1)))
    levels = [vocabulary.withColumn("p", single)]
    prices, maps = [], []
    for _ in range(order - 1):
        often = levels[-1].where(F.col("n") >= LEAST)
        maps.append(key_map(often))
        counts = (texts.mapInArrow(_gram_counter(spark.sparkContext.broadcast(maps)), "head long, tail long, n long")
                  .groupBy("head", "tail").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST)
                  .mapInArrow(_with_gram_keys, "key long, head long, tail long, n long"))
        levels.append(materialize(_level(materialize(counts, "model-counts"), often), "model-grams"))
        prices.append(materialize(_prices(levels[-1]), "model-prices"))

    # The last n-grams are no history of longer ones.
    priced = [level.join(price, "key", "left").withColumn("price", F.coalesce("price", F.lit(0.0)))
              for level, price in zip(levels, prices)] + [levels[-1].withColumn("price", F.lit(0.0))]
    least = [max(LEAST, total * share) for share in (WORD_SHARE, *[GRAM_SHARE] * (order - 1))]
    inside = [level.where(F.col("n") >= n).orderBy(F.desc("n"), "key").collect() for level, n in zip(priced, least)]
    beyond = [level.where(F.col("n") < n) for level, n in zip(priced, least)]

    words = {bytes(r["word"]): k for k, r in enumerate(inside[0])}
    number, last, longer = {r["key"]: k for k, r in enumerate(inside[0])}, {r["key"]: k for k, r in enumerate(inside[0])}, []
    for rows in inside[1:]:
        longer.append(([number[r["head"]] * len(words) + last[r["tail"]] for r in rows], [r["n"] for r in rows]))
        number, last = {r["key"]: k for k, r in enumerate(rows)}, {r["key"]: last[r["tail"]] for r in rows}
    automaton = Automaton(words, [r["n"] for r in inside[0]], longer, total, distinct)
    # Backoff weights count the n-grams beyond the automaton too.
    automaton.price[1:] = [r["price"] for rows in inside for r in rows]

    unseen = log10(0.5 / automaton.floor)
    added = beyond[0].select("key", F.lit(1).alias("known"), (F.col("p") - unseen).alias("base"),
                             (F.col("p") - unseen + F.col("price")).alias("gain"))
    grams = spark.createDataFrame([], "key long, n long, gain double")
    for level, price in zip(beyond[1:], prices):
        heads = price.select(F.col("key").alias("head"), F.col("price").alias("head_price"))
        grams = grams.unionAll(level.join(heads, "head").select(
            "key", "n", F.col("p") - F.col("lower") - F.col("head_price") + F.col("price")))
    grams = materialize(grams, "model-grams")
    often = F.col("n") >= max(LEAST, total * COMMON_SHARE)
    rare = grams.where(~often).select("key", F.lit(0), F.lit(0.0), "gain")
    common = grams.where(often).select("key", "gain").toArrow()
    # The automaton has added the n-grams it holds.
    known = np.array([r["key"] for rows in inside[1:] for r in rows], np.int64)
    keys, gains = np.append(known, common["key"].to_numpy()), np.append(np.zeros(len(known)), common["gain"].to_numpy())
    ranks = np.argsort(keys)
    return materialize(added.unionAll(rare), "model-values"), (automaton, keys[ranks], gains[ranks], key_map(grams)), total


def score(docs: DataFrame, held_out: Column, order: int = ORDER, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every document.

    The model learns from the documents for which ``held_out`` is false. ``n_known`` counts
    tokens that occur there, ``base_score`` is the log10 probability by single words and
    ``score`` that by the n-gram model. A missing or empty text is only its end. Rows equal in
    id and text come back as one; other columns are ignored.
    """
    text = body(text_col)
    values, model, total = fit(docs.where(~held_out).select(text.alias("text")), order)
    parts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                        text.alias("text")).mapInArrow(_reader(docs.sparkSession.sparkContext.broadcast(model), order), READ)

    def more(value: str) -> Column:
        return F.col("n") * F.coalesce(value, F.lit(0))

    sums = (parts.join(values, "key", "left").groupBy("doc_id", "text_hash")
            .agg(F.sum("copies").alias("copies"), F.sum("n_tokens").alias("n_tokens"),
                 F.sum(F.col("n_known") + more("known")).alias("n_known"),
                 F.sum(F.col("alone") + more("base")).alias("base_score"),
                 F.sum(F.col("walked") + more("gain")).alias("score")))
    # Copies of a row have equal sums, so each sum is a multiple of the row's own.
    return sums.withColumnRenamed("doc_id", id_col).select(
        F.col(id_col).alias("doc_id"), held_out.alias("held_out"),
        *[(F.col(c) / F.col("copies")).cast("long").alias(c) for c in ("n_tokens", "n_known")],
        F.lit(total).cast("long").alias("train_tokens"),
        *[(F.col(c) / F.col("copies")).alias(c) for c in ("base_score", "score")])
