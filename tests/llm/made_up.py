"""Documents made up for the tests; every word, label and credential in them is invented."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ka lo mi tu re vo sa ne".split() for b in "ran tel bis dor fum gal pek".split()]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


def documents(spark, texts, ids=None):
    """A table of documents with the given texts, which may be missing."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en" if k % 3 else "de", f"src{k % 4}", None if t is None else len(t))
            for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Missing, empty, blank, one-letter, very long, repeated and non-Latin texts."""
    return [None, "", "  \n\t ", "x", prose(1, 4000), prose(2, 30), prose(2, 30), "日本語のテキスト " * 9, "é\n" * 50]
