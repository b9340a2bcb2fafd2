"""Sampling of documents to target shares of tokens by source, language and topic.

Iterative proportional fitting scales the token counts of the cells (source, language,
topic) in turn to each set of target shares until all of them hold together. A cell's
factor, as a part of the largest one, is the probability with which its documents stay.
Nearly empty cells don't set the largest factor: they keep all they have, and cells with the
same values make up for the rest.

Values without a target fall into one cell for all others, whose share is left as it is.
So the number of cells depends on the targets alone and not on the corpus.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import BLANKS, body, packed, unit_hash

OTHER = "(other)"
SPARSE = 0.001


def topic_of(text: Column) -> Column:
    """A coarse topic from the form of a text: legal, tabular or prose."""
    return (F.when(F.contains(text, F.lit("License")) | F.contains(text, F.lit("Copyright")), "legal")
            .when(F.contains(text, F.lit(" | ")), "tabular").otherwise("prose"))


def rake(tokens: dict[tuple, float], targets: list[dict[str, float]],
         limit: float = float("inf")) -> dict[tuple, float]:
    """The factor of every cell with which the token shares meet all ``targets``, one dict of
    shares for each part of the cell key. Targets of absent values are spread over the others.
    Where targets contradict the empty cells, fitting ends when it gets no closer. No factor
    exceeds ``limit``; what a cell can't give for it falls to the others."""
    total = sum(tokens.values())
    factors = {cell: 1.0 for cell, n in tokens.items() if n > 0}
    if not factors:
        return {cell: 1.0 for cell in tokens}
    closest, full = float("inf"), set()
    while True:
        off = 0.0
        for part, wanted in enumerate(targets):
            have = defaultdict(float)
            for cell, factor in factors.items():
                have[cell[part]] += factor * tokens[cell]
            rest = have.get(OTHER, 0.0) / sum(have.values())
            named = sum(wanted[v] for v in have if v in wanted)
            for value, n in have.items():
                if value in wanted:
                    scale = wanted[value] / named * (1 - rest) * total / n
                else:
                    scale = rest * total / n
                for cell, factor in factors.items():
                    if cell[part] == value:
                        factors[cell] = min(limit, factor * scale)
                        off = max(off, abs(factors[cell] / factor - 1))
        if not full.issuperset(now := {cell for cell, factor in factors.items() if factor == limit}):
            # Another cell at its limit changes what the others have to reach.
            full |= now
            closest = float("inf")
            continue
        if off < 1e-10 or off > closest * 0.999:
            return {cell: factors.get(cell, 1.0) for cell in tokens}
        closest = off


def attainable(tokens: dict[tuple, float], targets: list[dict[str, float]]) -> dict[tuple, float]:
    """The factors of ``rake``, limited to the largest one outside the cells that want the most
    and hold at most ``SPARSE`` of all tokens together."""
    factors = rake(tokens, targets)
    left = SPARSE * sum(tokens.values())
    for cell in sorted((c for c in factors if tokens[c] > 0), key=factors.get, reverse=True):
        left -= tokens[cell]
        if left < 0:
            limited = rake(tokens, targets, factors[cell])
            return {c: f if tokens[c] > 0 else min(f, factors[cell]) for c, f in limited.items()}
    return factors


def calibrated(docs: DataFrame, targets: dict[str, dict[str, float]], topic: Column | None = None,
               text_col: str = "text") -> DataFrame:
    """Rows (row, tokens, <part>..., weight, probability): ``row`` holds the columns of ``docs``."""
    text = body(text_col)
    parts = {name: F.col(name) if name in docs.columns else topic if topic is not None else topic_of(text)
             for name in targets}
    cells = {name: F.when(col.isin([v for v, share in targets[name].items() if share > 0]), col).otherwise(OTHER)
             for name, col in parts.items()}
    trimmed = F.btrim(text, F.lit(BLANKS))
    rows = packed(docs, tokens=F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"\s+"))).cast("long"),
                  **{f"part_{name}": col for name, col in cells.items()})
    keys = [f"part_{name}" for name in targets]
    counted = {tuple(r)[:-1]: float(r["n"]) for r in rows.groupBy(*keys).agg(F.sum("tokens").alias("n")).collect()}
    factors = attainable(counted, list(targets.values()))
    most = max(factors.values(), default=1.0)
    # One branch for each cell keeps the factors inside the plan of the scan.
    weights = F.create_map(*[F.lit(x) for cell, f in factors.items() for x in ("\x1f".join(cell), f)]) \
        if factors else F.create_map(F.lit(""), F.lit(1.0))
    return (rows.withColumn("weight", F.element_at(weights, F.concat_ws("\x1f", *keys)))
            .withColumn("probability", F.col("weight") / F.lit(most)))


def mix(docs: DataFrame, targets: dict[str, dict[str, float]], topic: Column | None = None,
        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, <part>..., tokens, weight, probability, sampled) for every row of ``docs``.

    ``targets`` maps each part (a column of ``docs``, or ``topic``) to shares of the tokens.
    ``weight`` makes the weighted tokens meet the shares, ``probability`` is the chance to
    stay, and ``sampled`` the outcome, drawn from a hash of id and text so that a repeated run
    keeps the same rows. Missing texts have no tokens; missing values count as others.
    """
    rows = calibrated(docs, targets, topic, text_col)
    return rows.select(F.col(f"row.`{id_col}`").alias("doc_id"),
                       *[F.col(f"part_{name}").alias(name) for name in targets],
                       "tokens", "weight", "probability", _drawn(id_col, text_col).alias("sampled"))


def sample(docs: DataFrame, targets: dict[str, dict[str, float]], topic: Column | None = None,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``mix`` samples, with the columns of ``docs``."""
    return calibrated(docs, targets, topic, text_col).where(_drawn(id_col, text_col)).select("row.*")


def _drawn(id_col: str, text_col: str) -> Column:
    return unit_hash(F.col(f"row.`{id_col}`"), F.col(f"row.`{text_col}`"), F.lit("mix")) < F.col("probability")
