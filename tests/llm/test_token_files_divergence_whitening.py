"""Token files, the audit of sources and whitening against plain statements of them."""

import functools
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteoflow.llm import divergence, jobs, token_files, whitening

from .made_up import documents, odd_texts, prose


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


BLANKS = ["a  b", " a b ", "a \n b", "\n\n a", "a\tb  c", "a<|endoftext|> b", "it's  I'll 12 345,6", " ", "a  b"]


@functools.cache
def loaded(tokenizer):
    return Tokenizer.from_str(tokenizer)


def plain_ids(tokenizer, text):
    return [*loaded(tokenizer).encode(text or "", add_special_tokens=False).ids, 0]


def test_token_files_round_trip(spark, tokenizer, scratch):
    texts = odd_texts() + BLANKS
    docs = documents(spark, texts, [3 * k for k in range(len(texts))]).withColumn("frame", F.lit("the caller's"))
    token_files.write(docs, f"{scratch}/ids", tokenizer)
    rows = sorted(token_files.read(spark, f"{scratch}/ids").collect())
    start = 0
    for k, (row, text) in enumerate(zip(rows, texts, strict=True)):
        ids = plain_ids(tokenizer, text)
        assert (row.doc_id, row.start, row.n_tokens) == (3 * k, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    some = token_files.read(spark, f"{scratch}/ids", [6, 7, 30]).collect()
    assert sorted(some) == [rows[2], rows[10]]
    assert token_files.read(spark, f"{scratch}/ids", []).collect() == []


def test_token_files_are_ordinary_zstandard_and_notice_damage(spark, tokenizer, scratch):
    docs = documents(spark, [prose(k, 50) for k in range(5)], [None, None, 1, 2, 2]).coalesce(1)
    token_files.write(docs, f"{scratch}/ids", tokenizer)
    rows = token_files.read(spark, f"{scratch}/ids").collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0) for r in rows) == [(False, 0)] * 2 + [(True, 1), (True, 2), (True, 2)]
    assert [r.doc_id for r in token_files.read(spark, f"{scratch}/ids", [1]).collect()] == [1]
    names = [n for n in os.listdir(f"{scratch}/ids") if n.endswith(".zst")]
    plain = b""
    for name in names:
        with open(f"{scratch}/ids/{name}", "rb") as file:
            plain += zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert Counter(np.frombuffer(plain, "<u4").tolist()) == Counter(
        i for r in rows for i in np.frombuffer(r.ids, "<u4").tolist())
    with open(f"{scratch}/ids/{names[0]}", "r+b") as file:
        file.seek(30)
        file.write(b"\xff\x00\xff")
    with pytest.raises(Exception):
        token_files.read(spark, f"{scratch}/ids").collect()


def test_token_files_of_no_documents(spark, tokenizer, scratch):
    token_files.write(documents(spark, []), f"{scratch}/ids", tokenizer)
    assert token_files.read(spark, f"{scratch}/ids").collect() == []


def test_long_batches_are_encoded_in_slices(tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "SLICE_CHARS", 100)
    texts = pd.Series(["", "one two " * 30, *["three four five "] * 20, "", ""])
    encoder, sizes = token_files.Encoder(tokenizer, 0), []
    ids = encoder.ids
    monkeypatch.setattr(encoder, "ids", lambda part: sizes.append((len(part), sum(map(len, part)))) or ids(part))
    frames = token_files.packed(encoder, texts)
    assert all(n == 1 or chars <= 100 for n, chars in sizes) and sum(n for n, _ in sizes) == len(texts)
    unpack = zstandard.ZstdDecompressor().decompress
    assert [np.frombuffer(unpack(f), "<u4").tolist() for f in frames["frame"]] == [plain_ids(tokenizer, t) for t in texts]


def plain_audit(rows, least, top):
    """The audit term by term, without cells."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in terms]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    result = []
    for lang, source in counts:
        kept = [t for t, n in held[lang].items() if n >= least]
        own = {s: c for (k, s), c in counts.items() if k == lang}
        whole = sum(own.values(), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = shares(own[source]), shares(whole)
        pairs = []
        for other in own.keys() - {source}:
            r = shares(own[other])
            pairs.append((-sum(f(p[t], r[t]) for t in kept), other.encode()))
        terms = [(-f(p[t], q[t]), t.encode()) for t in kept if own[source][t] and p[t] > q[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            result += [(lang, source, part, item.decode(), -v, k) for k, (v, item) in enumerate(items, 1)]
    return sorted(result)


def test_audit_of_sources(spark):
    texts = [prose(k, 5 + k % 40) + " Zürich ÉCOLE don't" * (k % 3) for k in range(150)] + odd_texts() * 2
    rows = [(t, [None, "en", "de", "de"][k % 4], [None, "", "a", "b", "Ä"][k % 5]) for k, t in enumerate(texts)]
    rows += [("unique", "xx", "a"), ("words", "xx", "b"), (None, "yy", "alone"), ("12 !", "de", "no terms")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit(1))
    for least, top in ((10, 10), (2, 3)):
        assert sorted(map(tuple, divergence.audit(docs, least, top).collect())) == plain_audit(rows, least, top)
    assert divergence.audit(docs.limit(0)).collect() == []


def test_split_of_hard_matrices():
    r = np.random.default_rng(5)
    spectra = [[1, 2, 3], [1, 1, 1, 5], [0, 0, 0, 0, 7], [4, 4, 4], [0.0], [1e-9, 1, 1e6], range(9), r.random(64), [0, 0]]
    for spectrum in map(np.array, map(list, spectra)):
        q = np.linalg.qr(r.standard_normal((len(spectrum),) * 2))[0]
        a = q * spectrum @ q.T
        a = (a + a.T) / 2
        values, vectors = whitening.principal_components(a)
        scale = max(1e-300, np.abs(spectrum).max())
        assert np.allclose(values, np.sort(spectrum)[::-1], rtol=0, atol=1e-13 * scale)
        assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-13)
        assert np.abs(a @ vectors - vectors * values).max() <= 1e-12 * scale


def test_whitening(spark):
    r = np.random.default_rng(2)
    points = (r.standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0]).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = list(enumerate(points + points[:40] + odd)) + [(None, points[0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("x", F.lit("the caller's"))
    got = whitening.whiten(table).collect()
    x = np.floor(np.array(points) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert Counter(r.vec_id for r in got) == Counter({k: 4 for k in [*range(340), None]})
    for component in range(1, 5):
        own = {r.vec_id: r for r in got if r.component == component}
        white = (x - sums / n) @ vectors[:, -component] / np.sqrt(values[-component])
        sign = np.sign(white[0] * own[0].whitened)
        for k in range(340):
            assert own[k].whitened == pytest.approx(sign * white[k % 300], abs=1e-10)
            assert (own[k].n, own[k].deviation) == (n, int(((n * x[k % 300] - sums) ** 2).sum()))
            assert own[k].explained == pytest.approx(values[-component] / values.sum())
            assert own[k].identity_error < 1e-9


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).collect() == []
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect() == []


def test_stored_tables(spark, data_root, tokenizer):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in jobs.table(spark, folder, "documents").collect()}
    start = 0
    for row in sorted(jobs.tokenized_documents(spark, folder).collect()):
        ids = plain_ids(tokenizer, texts.pop(row.doc_id))
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not texts
    docs = jobs.table(spark, folder, "documents").select("text", "lang", "source").collect()
    assert sorted(map(tuple, jobs.source_divergence(spark, folder).collect())) == plain_audit(docs, 10, 10)
    white = jobs.whitened_embeddings(spark, folder).collect()
    assert len(white) == 4 * jobs.table(spark, folder, "embeddings").count()
    assert max(r.identity_error for r in white) < 1e-4
