"""How the vocabulary of each source differs from that of the other sources in its language.

Terms are runs of letters; ASCII capitals count as small ones. A language keeps the terms that
enough of its documents hold. Every source, and the language as a whole, gives each kept term a
smoothed share in billionths. Two shares p and q diverge by (p - q)² / (p + q), in whole numbers.

A term's divergence from its language depends only on how often each side has it. So terms with the
same two counts form a cell, the formula runs once for a cell, and only the cells that reach the top ranks
are expanded to their terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .common import UPPER, body

# Everything in ASCII but letters separates terms. UTF-8 uses no ASCII byte in other characters.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
LETTERS = LETTERS.translate(bytes.maketrans(UPPER.encode(), UPPER.lower().encode()))
HELD_TERMS = 500_000
COUNTS = "lang string, source string, term binary, occurrences long, documents long"


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, added up as far as memory allows. Every group
    also has a row without a term."""
    occurrences, documents = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in occurrences.items():
            held = documents[lang, source]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * (len(terms) + 1), pa.string()),
                "source": pa.array([source] * (len(terms) + 1), pa.string()),
                "term": pa.array([None, *terms], pa.binary()),
                "occurrences": pa.array([0, *terms.values()], pa.int64()),
                "documents": pa.array([0, *map(held.__getitem__, terms)], pa.int64())})
        occurrences.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = text.translate(LETTERS).split()
            occurrences[lang, source].update(terms)
            documents[lang, source].update(set(terms))
            if sum(map(len, occurrences.values())) > HELD_TERMS:
                yield from counted()
    yield from counted()


def _share(occurrences: Column, total: Column) -> Column:
    """The smoothed share of a term in billionths. Decimals keep the product from overflowing."""
    above = (occurrences + 2).cast("decimal(19,0)") * F.lit(10 ** 9).cast("decimal(10,0)")
    return 1 + F.call_function("div", above, (total + 2 * F.col("kept")).cast("decimal(19,0)"))


def _divergence(p: str, q: str) -> Column:
    gap = F.col(p) - F.col(q)
    return F.call_function("div", gap * gap, F.col(p) + F.col(q))


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergence of every two places in the lists of shares, added up for each language."""
    sums = {}
    for batch in batches:
        langs, shares = batch.column("lang").dictionary_encode(), batch.column("shares")
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            own = shares.filter(pa.compute.equal(langs.indices, code))
            p = own.flatten().to_numpy().reshape(len(own), -1)
            total = sums.setdefault(lang, np.zeros((p.shape[1],) * 2, np.int64))
            for k in range(p.shape[1] - 1):
                gap = p[:, k + 1:] - p[:, k, None]
                total[k, k + 1:] += (gap * gap // (p[:, k + 1:] + p[:, k, None])).sum(axis=0)
    for lang, total in sums.items():
        a, b = np.triu_indices(len(total), 1)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([lang] * len(a), pa.string()), "a": pa.array(a, pa.int32()),
            "b": pa.array(b, pa.int32()), "value": total[a, b]})


def _between_sources(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of every two sources of a language, summed over all its kept terms."""
    sources = groups.groupBy("lang").agg(
        F.first("kept").alias("kept"), F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"))
    shares = F.transform("sources", lambda s: _share(
        F.coalesce(F.element_at("counts", s["source"]), F.lit(0)), s["total"]))
    sums = (terms.select("lang", F.map_from_entries("own").alias("counts")).join(sources, "lang")
            .select("lang", shares.alias("shares")).mapInArrow(_pair_sums, "lang string, a int, b int, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    # The formula is the same in both directions.
    both = sums.unionByName(sums.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    places = sources.select("lang", F.posexplode("sources.source"))
    pairs = (places.toDF("lang", "a", "source").join(places.toDF("lang", "b", "item"), "lang").where("a != b")
             .join(both, ["lang", "a", "b"], "left"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.select("lang", "source", F.lit("pair").alias("part"), "item",
                         F.coalesce("value", F.lit(0)).alias("value"))
            .withColumn("rank", F.row_number().over(order)))


def _top_terms(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms that a source has most above its language."""
    own = terms.select("lang", "term", "occurrences", F.inline("own").alias("source", "n"))
    cell = ["lang", "source", "n", "occurrences"]
    cells = (own.groupBy(cell).agg(F.count("*").alias("terms")).join(groups, ["lang", "source"])
             .select(*cell, "terms", _share(F.col("n"), F.col("total")).alias("p"),
                     _share(F.col("occurrences"), F.col("lang_total")).alias("q"))
             .where("p > q").select(*cell, "terms", _divergence("p", "q").alias("value")))
    higher = (Window.partitionBy("lang", "source").orderBy(F.desc("value"))
              .rowsBetween(Window.unboundedPreceding, -1))
    values = (cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
              .select("lang", "source", "value", F.coalesce(F.sum("terms").over(higher), F.lit(0)).alias("above"))
              .where(F.col("above") < top))
    equal = Window.partitionBy("lang", "source", "value").orderBy("term")
    return (own.join(cells.join(values, ["lang", "source", "value"]).drop("terms"), cell)
            .withColumn("place", F.row_number().over(equal)).where(F.col("place") <= top)
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value",
                    (F.col("above") + F.col("place")).cast("int").alias("rank"))
            .where(F.col("rank") <= top))


def audit(docs: DataFrame, least_documents: int = 10, top: int = 10, text_col: str = "text",
          lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks the other sources of the language by their divergence from this one.
    Part ``term`` ranks the ``top`` terms whose share here exceeds that in the whole language.
    Equal values stand in UTF-8 order. A missing text, language or source counts as an empty
    one. Every row is a document, repeated rows too. A source without kept terms has pairs only,
    and a language without any has pairs of value 0. Other columns are ignored.
    """
    counts = materialize(
        docs.select(body(lang_col).alias("lang"), body(source_col).alias("source"),
                    body(text_col).cast("binary").alias("text"))
        .mapInArrow(_term_counts, COUNTS)
        .groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("n"), F.sum("documents").alias("documents")),
        "term-counts")
    terms = materialize(
        counts.where("term IS NOT NULL").groupBy("lang", F.col("term").cast("string").alias("term"))
        .agg(F.sum("documents").alias("documents"), F.sum("n").alias("occurrences"),
             F.collect_list(F.struct("source", "n")).alias("own"))
        .where(F.col("documents") >= least_documents), "kept-terms")
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("occurrences").alias("lang_total"))
    totals = terms.select("lang", F.inline("own")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = materialize(
        counts.where("term IS NULL").select("lang", "source").join(langs, "lang", "left")
        .join(totals, ["lang", "source"], "left").na.fill(0, ["kept", "lang_total", "total"]), "sources")
    return _between_sources(terms, groups).unionByName(_top_terms(terms, groups, top))
