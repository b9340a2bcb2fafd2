"""Document fingerprints from closed syncmers.

A text is cut into pieces at blanks and after certain characters, so that cuts depend on the
characters themselves and not on where a word began: one character more or less changes only the
pieces around it. In scripts written without spaces every character is a piece. A
k-mer is a run of ``K`` pieces. It is a closed syncmer when the smallest of its inner
pieces, by hash, is its first or its last one. Whether a k-mer is chosen depends on nothing
around it, so two texts choose the same k-mers wherever they agree, whatever was moved,
added or cut elsewhere. The fingerprint holds every syncmer in text order: its position,
counted in pieces, in the upper 32 bits of a number and its hash in the lower ones. So two
fingerprints tell the share of syncmers in common, and where common passages stand.

Only Spark's own column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import body

K = 8
# Thai to Burmese, Khmer, Japanese and Chinese.
UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
# Letters and digits that end a piece: Latin, Cyrillic and Greek a and o, 0 and 5.
ENDS = "aoAO\u0430\u043e\u0410\u041e\u03b1\u03bf\u0391\u039f05"
PIECE = f"[{UNSPACED}{ENDS}]|[^\\s{UNSPACED}{ENDS}]+[{ENDS}]?"
HASH = (1 << 32) - 1


def fingerprint(text: Column) -> Column:
    """Positions and hashes of the closed syncmers of ``text``, in its order. A text of fewer
    than ``K`` pieces has one k-mer of all its pieces, a text without any has none."""
    pieces = F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda p: F.xxhash64(p))
    # One array of one element carries the pieces, so that they are computed once.
    return F.transform(F.array(pieces), _syncmers)[0]


def _syncmers(pieces: Column) -> Column:
    last = F.greatest(F.size(pieces) - K, F.lit(0))
    starts = F.when(F.size(pieces) > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))

    def chosen(i: Column) -> Column:
        own = [F.get(pieces, i + j) for j in range(K)]
        smallest = F.least(*own)
        return (smallest == own[0]) | (smallest == own[-1])

    def placed(i: Column) -> Column:
        hashed = F.hash(*[F.get(pieces, i + j) for j in range(K)]).cast("long")
        return F.shiftleft(i.cast("long"), 32).bitwiseOR(hashed.bitwiseAND(F.lit(HASH)))

    return F.transform(F.filter(starts, lambda i: chosen(i) | (F.size(pieces) < K)), placed)


def likeness(a: Column, b: Column) -> Column:
    """Share of common syncmers, from 0 to 1, wherever they stand. Two empty fingerprints are
    alike."""
    a, b = (F.transform(x, lambda h: h.bitwiseAND(F.lit(HASH))) for x in (a, b))
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / every)


def as_text(syncmers: Column) -> Column:
    return F.array_join(F.transform(syncmers, lambda h: F.lower(F.hex(h))), " ")


def _part_of(id_col: Column, firsts: list) -> Column:
    """The position of the last of the sorted ``firsts`` that isn't above ``id_col``, found by
    halving; ids below all of them and missing ids get 0."""
    if not firsts:
        return F.lit(0)
    known, low = F.array(*[F.lit(x) for x in firsts]), F.lit(0)
    step = 1 << len(firsts).bit_length()
    steps = F.array(*[F.lit(step >> k) for k in range(step.bit_length())])
    return F.aggregate(steps, low, lambda at, s: F.when(F.get(known, at + s) <= id_col, at + s).otherwise(at))


def with_next(docs: DataFrame, part_rows: int = 2000) -> DataFrame:
    """(doc_id, doc, next): the columns of each document but its id as a struct, beside those
    of the next document by ascending id; the last one is beside the first.

    Documents are dealt by ranges of ids. Each range begins with a document whose id is known,
    and that document also travels to the end of the range before it. Documents without an id
    come before the others.
    """
    parts = max(1, min(10_000, docs.count() // part_rows))
    cuts = docs.agg(F.min("doc_id").alias("first"), F.percentile_approx(
        "doc_id", [k / parts for k in range(parts)], 10 * parts).alias("cuts")).first()
    firsts = sorted({cuts["first"], *(cuts["cuts"] or [])} - {None})
    part = _part_of(F.col("doc_id"), firsts)
    rows = docs.select("doc_id", F.struct(*[c for c in docs.columns if c != "doc_id"]).alias("doc"))
    guests = (rows.where(F.col("doc_id").isin(firsts) if firsts else F.lit(True))
              .groupBy("doc_id").agg(F.min("doc").alias("doc")))
    rows = (rows.select("doc_id", "doc", part.alias("part"), F.lit(0).alias("guest"))
            .unionAll(guests.select("doc_id", "doc", F.pmod(part - 1, F.lit(max(1, len(firsts)))),
                                    F.lit(1))))
    order = Window.partitionBy("part").orderBy("guest", "doc_id", "doc")
    return (rows.withColumn("next", F.lead("doc").over(order)).where("guest = 0")
            .select("doc_id", "doc", "next"))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all documents and of a test edit of each.

    The edit replaces the last half of a text's code points by the first ones of the next
    document, as many or all it has. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next, the likeness of a document's fingerprint
    to that of its edited text and to the next document's. Missing texts count as empty;
    equal texts have equal fingerprints; other columns are ignored.
    """
    text = body(text_col)
    rows = with_next(docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), fingerprint(text).alias("print")))
    own, following = F.col("doc.text"), F.col("next.text")
    n = F.char_length(own)
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(own, F.lit(1), n - half), F.substring(following, F.lit(1), half))
    drawn = rows.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"),
                        F.col("doc.print").alias("own"), F.col("next.print").alias("next"))
    drawn = drawn.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", "next",
                         fingerprint(F.col("edited")).alias("changed"))
    return drawn.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                        as_text(F.col("changed")).alias("edited_fingerprint"),
                        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                        likeness(F.col("own"), F.col("next")).alias("near_next"))
