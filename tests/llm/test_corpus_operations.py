"""Each corpus operation against a plain statement of it on small made-up documents."""

import functools
import itertools
import math
import random
import re
import time
import uuid
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from meteoflow.llm import (backoff_model, components, decontamination, jobs, line_dedup, mixing, near_duplicates,
                           rule_ensemble, secret_ledger, sharding, syncmers, toxicity)

from .made_up import documents, odd_texts, prose


def best_split(sizes, shards):
    """The smallest largest sum over all contiguous splits."""
    ends = [0, *itertools.accumulate(sizes)]
    return min(max(ends[b] - ends[a] for a, b in zip((0, *cuts), (*cuts, len(sizes))))
               for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))


def test_smallest_capacity_and_cuts():
    r = random.Random(3)
    for _ in range(60):
        sizes = [r.choice([0, 1, 2, 5, 30]) for _ in range(r.randint(1, 9))]
        shards = r.randint(1, 4)
        best = best_split(sizes, shards)
        assert sharding.smallest_capacity(sizes, shards) == best
        cuts = [0, *sharding.cut_points(sizes, shards), len(sizes)]
        assert cuts == sorted(cuts) and len(cuts) == shards + 1
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best


def test_shards_keep_equal_texts_and_number_slots(spark):
    texts = [prose(k % 50, 20) for k in range(120)] + odd_texts()
    docs = documents(spark, texts).withColumn("shard", F.lit("the caller's")).withColumn("cell", F.lit(1))
    rows = sharding.shard(docs, shards=5).collect()
    assert len(rows) == len(texts) and {r["cell"] for r in rows} == {1}
    by_text, by_shard = defaultdict(set), defaultdict(list)
    for r in rows:
        by_text[r["text"] or ""].add(r["shard"])
        by_shard[r["shard"]].append(r["slot"])
        assert r["size"] == len((r["text"] or "").encode()) + 8
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())


def test_shared_lines(spark):
    texts = ["One shared line\nown line number 1", " one SHARED line\t\nshort\n", "short\n\none shared line\nÉtude partagée",
             "étude partagée\nÉtude partagée ", *odd_texts()]
    got = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(documents(spark, texts)).collect()}

    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or i == min(holders[key(x)])]
        assert (got[i]["n_lines"], got[i]["n_dropped"], got[i]["text"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_shared_lines_of_rows_that_repeat_an_id(spark):
    texts = ["a line of the first", "own line number 7\na line of the first", "a line of the first\nown line number 8", None]
    got = line_dedup.drop_shared_lines(documents(spark, texts, [1, 2, 2, None])).collect()
    assert sorted((r["doc_id"] or 0, r["n_dropped"], r["text"]) for r in got) == [
        (0, 0, ""), (1, 0, texts[0]), (2, 1, "own line number 7"), (2, 1, "own line number 8")]
    docs = documents(spark, texts, [1, 2, 2, None])
    assert {r["n_dropped"] for r in line_dedup.drop_shared_lines(docs, min_documents=3).collect()} == {0}


def test_lines_are_hashed_once(spark):
    kept = line_dedup.drop_shared_lines(documents(spark, ["a line of many", "a line of many\nand another"]))
    assert "md5" not in kept._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.text for r in kept.collect()) == ["a line of many", "and another"]


def test_many_shared_lines_take_linear_time(spark):
    def seconds(n):
        text = "\n".join(f"shared line number {k}" for k in range(n))
        docs, start = documents(spark, [text, text + "\nthe end of it"]), time.perf_counter()
        assert [r["n_dropped"] for r in line_dedup.drop_shared_lines(docs).orderBy("doc_id").collect()] == [0, n]
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(80_000) < 3 * seconds(20_000) + 3


def test_components(spark):
    r = random.Random(5)
    links = [(r.randrange(60), r.randrange(60)) for _ in range(45)]
    root = {n: n for pair in links for n in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {x["node"]: x["root"] for x in got} == {n: root[n] for n in linked}


def test_near_duplicate_classes_equal_all_pairs(spark):
    r = random.Random(9)
    texts = odd_texts()
    for base in range(6):
        words = prose(100 + base, 120).split()
        for _ in range(7):
            copy = list(words)
            for _ in range(r.choice([0, 1, 2, 4, 9])):
                copy[r.randrange(len(copy))] = f"new{r.randrange(99)}"
            texts.append(" ".join(copy))
    texts += [prose(900 + k, 60) for k in range(20)]

    def weights(t):
        w = (t or "").lower().split()
        n = Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4)))
        return {g: 1 + math.log(c) for g, c in n.items()}

    def alike(a, b):
        return sum(1 / sum(max(a.get(e, 0) / a[d], b.get(e, 0) / b[d]) for e in a.keys() | b.keys())
                   for d in a.keys() & b.keys())

    sets, root = [weights(t) for t in texts], list(range(len(texts)))
    sure = {}
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a].keys() & sets[b].keys():
            sure[a, b] = alike(sets[a], sets[b])
    for _ in texts:
        for (a, b), j in sure.items():
            if j >= 0.8:
                root[a] = root[b] = min(root[a], root[b])
    got = {x["doc_id"]: x["class_id"] for x in near_duplicates.classes(documents(spark, texts)).collect()}
    assert got == dict(enumerate(root))


def test_similar_documents_share_a_rare_shingle():
    r = np.random.default_rng(3)
    counts, alike = r.integers(2, 5, near_duplicates.SLOTS), 0
    for _ in range(4000):
        pool = r.choice(10**6, 40, replace=False).astype(np.uint64)
        sides = []
        for own in (r.integers(0, 9), r.integers(0, 9)):
            shingle = np.append(pool[:30], r.integers(10**6, 10**9, own).astype(np.uint64))
            sides.append((np.unique(shingle), 1 + np.log(r.integers(1, 3, len(np.unique(shingle))))))
        (a, x), (b, y) = sides
        if near_duplicates.similarity(a, x, b, y) >= near_duplicates.SIMILARITY:
            alike += 1
            first, second = (dict(zip(*near_duplicates.rarest(np.zeros(len(s), int), s, w, counts)[1:])) for s, w in sides)
            assert any((1 - first[e]) * (1 - second[e]) >= 0.8 * (1 - first[e] * second[e]) - 1e-6
                       for e in first.keys() & second.keys())
            one, other = (near_duplicates.odd_bits(np.zeros(len(s), int), s << np.uint64(40), 1) for s, _ in sides)
            assert np.bitwise_count(one ^ other).sum() <= 2 / 9 * max(x.sum(), y.sum()) + 1e-6
    assert alike > 100


def test_one_document_of_each_class_stays(spark):
    docs = documents(spark, [prose(1, 50), prose(1, 50), prose(2, 50), None, ""], [5, 3, 4, 9, 9])
    docs = docs.withColumn("_node", F.lit("the caller's")).withColumn("node", F.lit(1))
    kept = near_duplicates.keep_first(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 9]


def test_different_texts_with_one_id_or_none_stay(spark):
    docs = documents(spark, [prose(k, 50) for k in (1, 2, 3, 4, 4, 5, 5)], [None, None, 7, 7, 7, None, 8])
    kept = [(r["doc_id"], r["text"]) for r in near_duplicates.keep_first(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, prose(1, 50)), (None, prose(2, 50)), (7, prose(3, 50)),
                                            (7, prose(4, 50)), (8, prose(5, 50))], key=str)


def test_benchmark_passages(spark):
    item = prose(7, 30)
    edited = item[:50] + "X" + item[51:90] + item[92:]
    texts = [prose(8, 80) + " " + item.upper() + " " + prose(9, 40), edited, prose(10, 300), *odd_texts()]
    benchmark = spark.createDataFrame([(4, item), (5, None), (6, "short"), (7, prose(11, 30))], "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found.keys() == {(0, 4), (1, 4)}
    first = found[0, 4]
    assert texts[0][first["start"]:first["stop"]].lower() == item and first["edits"] == 0
    assert found[1, 4]["edits"] == 3
    left = decontamination.drop_leaks(docs, benchmark)
    assert left.columns == docs.columns and left.count() == len(texts) - 2
    assert decontamination.drop_leaks(docs, benchmark.limit(0)).count() == len(texts)


def test_benchmark_items_in_several_blocks(spark, monkeypatch):
    passages = [prose(60 + k, 30) for k in range(12)]
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    texts = [" ".join([prose(90 + k, 20), *passages[k:k + 3], prose(120 + k, 20)]) for k in range(0, 12, 4)] + odd_texts()
    docs = documents(spark, texts)
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", sum(map(len, passages)) // 4)
    assert len(list(decontamination.searches(benchmark))) > 3
    found = sorted((r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect())
    assert found == [(i, k) for i, t in enumerate(texts) for k, p in enumerate(passages) if t and p in t] and len(found) == 9
    assert decontamination.drop_leaks(docs, benchmark).count() == len(texts) - 3


def test_capitals_beside_a_dotted_capital_i(spark):
    item = prose(7, 30)
    benchmark = spark.createDataFrame([(4, item)], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, ["\u0130zmir " + item.upper()]), benchmark).collect()
    assert [(r["item_id"], r["start"], r["edits"]) for r in found] == [(4, 6, 0)]
    model = toxicity.Model({"zorgle": 9.0}, -4.0)
    assert model.score("\u0130zmir. ZORGLE")[1] == [(6, 13)]


def test_raking_meets_all_targets():
    tokens = {(a, b): n for (a, b), n in zip(itertools.product("xyz", "pq"), [50, 3, 20, 9, 4, 14])}
    targets = [{"x": 0.5, "y": 0.25, "z": 0.25}, {"p": 0.6, "q": 0.4}]
    factors = mixing.rake(tokens, targets)
    weighted = {c: n * factors[c] for c, n in tokens.items()}
    for part, wanted in enumerate(targets):
        for value, share in wanted.items():
            assert sum(w for c, w in weighted.items() if c[part] == value) / sum(weighted.values()) == pytest.approx(share)
    assert mixing.rake({}, targets) == {}


def test_a_single_odd_document_does_not_thin_out_the_others(spark):
    docs = documents(spark, [prose(k, 30) for k in range(900)] + ["a | b"])
    targets = {"lang": {"en": 0.6, "de": 0.4}, "topic": {"prose": 0.95, "tabular": 0.05}}
    assert mixing.sample(docs, targets).count() > 600
    assert "tabular" not in jobs.GOOD_TARGETS["topic"]


def test_mixing_keeps_the_columns_and_the_rate(spark):
    docs = documents(spark, [prose(k, 30) for k in range(900)] + odd_texts()).withColumn("weight", F.lit("own"))
    targets = {"lang": {"en": 0.5, "de": 0.5}}
    rows = mixing.mix(docs, targets).collect()
    assert sum(r["sampled"] for r in rows) == pytest.approx(sum(r["probability"] for r in rows), rel=0.15)
    kept = mixing.sample(docs, targets)
    assert kept.columns == docs.columns and kept.count() == sum(r["sampled"] for r in rows)


def test_secrets_and_ledger(spark):
    key = "0123456789abcdef0123456789"  # made up
    texts = [f"é api_key = '{key}' and", "AKIA" + "Z" * 16 + " AKIAZZ", "passwd: abc", *odd_texts(), f"é api_key = '{key}' and"]
    docs, ledger = documents(spark, texts), f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"
    rows = {r["doc_id"]: r for r in secret_ledger.scan(docs, ledger).collect()}
    assert len(rows) == len(texts)
    assert rows[0]["spans"] == "assign:2:39,hex:13:39" and rows[len(texts) - 1]["spans"] == rows[0]["spans"]
    assert rows[1]["spans"] == "access:0:20" and rows[2]["spans"] == ""
    more = docs.unionByName(documents(spark, ["token=abcdefgh"], [99]))
    assert {r["doc_id"]: r["spans"] for r in secret_ledger.scan(more, ledger).collect()}[99] == "assign:0:14"
    # Contents equal to ones already in the ledger were not scanned again.
    assert spark.read.parquet(ledger).count() == len({t or "" for t in texts}) + 1
    # What overlapping runs scan twice counts once.
    spark.createDataFrame(spark.read.parquet(ledger).collect(), spark.read.parquet(ledger).schema).write.mode("append").parquet(ledger)
    assert secret_ledger.scan(docs, ledger).count() == len(texts)


def test_fingerprints(spark):
    texts = [prose(k, 80) for k in range(30)] + odd_texts()
    ids = [k * k * 1000003 for k in range(len(texts))]
    rows = {r["doc_id"]: r for r in syncmers.fingerprints(documents(spark, texts, ids)).collect()}
    import hashlib
    prints = {}
    for k, i in enumerate(ids):
        own, after = texts[k] or "", texts[(k + 1) % len(texts)] or ""
        half = len(own) // 2
        assert rows[i]["edited_sha256"] == hashlib.sha256((own[:len(own) - half] + after[:half]).encode()).hexdigest()
        assert prints.setdefault(own, rows[i]["fingerprint"]) == rows[i]["fingerprint"]
    assert all(rows[i]["near_edited"] > 0.1 > rows[i]["near_next"] for i in ids[:29])


def test_fingerprints_place_a_short_common_passage(spark):
    passage = prose(1, 60)
    texts = [" ".join([prose(10, 2000), passage, prose(11, 900)]), " ".join([prose(12, 300), passage, prose(13, 2500)])]
    rows = {r["doc_id"]: r for r in syncmers.fingerprints(documents(spark, texts)).collect()}
    first, second = ([divmod(int(x, 16), 1 << 32) for x in rows[i]["fingerprint"].split()] for i in (0, 1))
    assert first == sorted(first) and len(first) > 500 and rows[0]["near_next"] > 0
    places = {h: at for at, h in second}
    before = [len(re.findall(syncmers.PIECE, prose(*part))) for part in ((10, 2000), (12, 300))]
    shifts = Counter(at - places[h] for at, h in first if h in places)
    assert shifts[before[0] - before[1]] >= 10


def test_chosen_syncmers(spark):
    texts = [prose(3, 200), "日本語のテキスト" * 5, "a b", *odd_texts()]
    rows = {r["doc_id"]: r for r in syncmers.fingerprints(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        order = [(xxhash.xxh64_intdigest(p, 42) ^ 1 << 63) for p in re.findall(syncmers.PIECE, text or "", re.ASCII)]
        windows = [order[at:at + syncmers.K] for at in range(max(1, len(order) - syncmers.K + 1))]
        chosen = [at for at, w in enumerate(windows) if w and (len(w) < syncmers.K or min(w) in (w[0], w[-1]))]
        assert [int(x, 16) >> 32 for x in rows[i]["fingerprint"].split()] == chosen


def test_one_more_character_in_text_without_spaces(spark):
    """The next document of each is the same text with one character inserted."""
    r = random.Random(4)
    for letters in ([chr(0x4e00 + k) for k in range(3000)], "abcdefghijklmnopqrstuvwxyz0123456789"):
        text = "".join(r.choice(letters) for _ in range(4000))
        row = syncmers.fingerprints(documents(spark, [text, text[:100] + letters[7] + text[100:]])).orderBy("doc_id").first()
        assert row["near_next"] > 0.9


def test_backoff_model(spark):
    texts = [prose(k % 40, 60) for k in range(200)] + odd_texts()
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r for r in backoff_model.score(docs, F.col("doc_id") % 5 == 1).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i % 5 != 1 for w in backoff_model.tokens(t or ""))
    total = sum(counts.values())
    for i, t in enumerate(texts):
        seen = backoff_model.tokens(t or "")
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in seen)
        assert rows[i]["base_score"] == pytest.approx(base)
        assert (rows[i]["n_tokens"], rows[i]["train_tokens"]) == (len(seen), total)
        assert rows[i]["n_known"] == sum(counts[w] > 0 for w in seen)
    assert sum(r["score"] for r in rows.values()) > sum(r["base_score"] for r in rows.values())


@pytest.mark.parametrize("share, common", [(0, 1), (0.004, 1), (1, 1), (0.004, 0.002), (1, 0.002), (1, 0)])
def test_scores_hold_all_repeated_ngrams(spark, monkeypatch, share, common):
    """However little fits in the automaton and beside it, the score is that of the complete model."""
    monkeypatch.setattr(backoff_model, "WORD_SHARE", share / 2)
    monkeypatch.setattr(backoff_model, "GRAM_SHARE", share)
    monkeypatch.setattr(backoff_model, "COMMON_SHARE", common)
    texts = [" ".join([prose(k % 30, 40), prose(k, 9), prose(k % 7, 12)]) for k in range(150)] + odd_texts()
    rows = {r["doc_id"]: r for r in backoff_model.score(documents(spark, texts), F.col("doc_id") % 5 == 1).collect()}
    seen = [backoff_model.tokens(t or "") for t in texts]
    counts = Counter(tuple(s[i:i + n]) for k, s in enumerate(seen) if k % 5 != 1 for n in (1, 2, 3) for i in range(len(s) - n + 1))
    single = {g: n for g, n in counts.items() if len(g) == 1}
    kept, after = {g: n for g, n in counts.items() if len(g) > 1 and n >= backoff_model.LEAST}, defaultdict(list)
    for g in kept:
        after[g[:-1]].append(g)

    def chance(g):
        if len(g) == 1:
            return (single.get(g, 0) + 0.5) / (sum(single.values()) + 0.5 * (len(single) + 1))
        return (kept[g] - backoff_model.DISCOUNT) / counts[g[:-1]] if g in kept else weight(g[:-1]) * chance(g[1:])

    @functools.cache
    def weight(history):
        own = after.get(history, [])
        return max(1e-9, 1 - sum(map(chance, own))) / max(1e-9, 1 - sum(chance(g[1:]) for g in own))

    for k, s in enumerate(seen):
        assert rows[k]["score"] == pytest.approx(sum(math.log10(chance(tuple(s[max(0, i - 2):i + 1]))) for i in range(len(s))))


def test_common_ngrams_are_added_while_reading(spark, monkeypatch):
    """Only rare words and n-grams become rows that meet the model's tables."""
    monkeypatch.setattr(backoff_model, "GRAM_SHARE", 1)
    texts = [prose(k % 5, 30) for k in range(40)]
    values, model, _ = backoff_model.fit(documents(spark, texts).select("text"))
    assert values.count() == 0 and len(model[1]) > 0
    batch = pa.RecordBatch.from_arrays([pa.array(range(40)), pa.array(range(40)), pa.array(texts)], ["doc_id", "text_hash", "text"])
    rows = pa.Table.from_batches(backoff_model._reader(SimpleNamespace(value=model), 3)([batch]))
    assert rows["doc_id"].to_pylist() == list(range(40))


def test_automaton_probabilities_sum_to_one():
    words = {b"a": 0, b"b": 1, backoff_model.END: 2}
    model = backoff_model.Automaton(words, [50, 40, 10], [([1, 3], [30, 25])], 100, 3)
    for state in range(3):
        mass = 0.0
        for w in range(3):
            p, at = 0.0, state
            while at * 3 + w not in model.arcs:
                p, at = p + model.price[at], model.fail[at]
            mass += 10 ** (p + model.arcs[at * 3 + w][1])
        unseen = 0.5 / model.floor * (10 ** model.price[state])
        assert mass + unseen == pytest.approx(1, abs=1e-6)


def test_toxic_sentences(spark):
    texts = [". ".join(prose(10 * k + s, 8) + (" zorgle" if k % 4 == 0 and s == k % 3 else "") for s in range(3)) for k in range(240)]
    docs = documents(spark, texts + odd_texts())
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(160)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    rows = {x["doc_id"]: x for x in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((rows[k]["score"] >= 0.7) == (k % 4 == 0) for k in range(160, 240))
    assert "zorgle" in texts[200][slice(*rows[200]["offending"][0])] and len(rows[200]["offending"]) == 1
    assert all(0 <= x["score"] <= 1 for x in rows.values()) and len(rows) == 249
    assert toxicity.score(docs, toxicity.fit(docs, labels.limit(0))).count() == 249


def test_long_clean_texts_stay_clean(spark):
    """Clean texts hold a doubtful word now and then; toxic ones hold many."""
    def text(k):
        toxic = k % 4 == 0
        return ". ".join(prose(20 * k + s, 8) + (" vexil" if (s % 2 if toxic else s == 3 and k % 11 == 0) else "") for s in range(8))

    texts = [text(k) for k in range(400)]
    clean = [t for k, t in enumerate(texts) if k % 4]
    long = [". ".join(clean), ". ".join(["qua"] * 10_000), ". ".join(clean) + ". " + ". ".join(["vexil"] * 100)]
    docs = documents(spark, texts + long)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)], "doc_id long, toxic int")
    rows = {x["doc_id"]: x["score"] for x in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((rows[k] >= 0.7) == (k % 4 == 0) for k in range(300, 400))
    assert rows[400] < 0.3 and rows[401] < 0.3 and rows[402] >= 0.7


def test_quality_rules(spark):
    texts = [prose(k, 40) if k % 2 else prose(k, 40).upper().replace(" ", "!! ") for k in range(200)]
    docs = documents(spark, texts + odd_texts()).withColumn("score", F.lit("own"))
    labels = spark.createDataFrame([(k, k % 2) for k in range(120)], "doc_id long, quality int")
    scored = rule_ensemble.score(docs, rule_ensemble.fit(docs, labels))
    rows = {x["row"]["doc_id"]: x["score"] for x in scored.collect()}
    assert all((rows[k] >= 0.7) == bool(k % 2) for k in range(120, 200))
    assert all(0 <= x <= 1 for x in rows.values()) and len(rows) == 209


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).where("false")
    assert sharding.shard(docs).count() == line_dedup.drop_shared_lines(docs).count() == 0
    assert near_duplicates.classes(docs).count() == syncmers.fingerprints(docs).count() == 0
    assert mixing.mix(docs, {"lang": {"en": 1.0}}).count() == backoff_model.score(docs, F.lit(False)).count() == 0
    assert secret_ledger.scan(docs, f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}").count() == 0
