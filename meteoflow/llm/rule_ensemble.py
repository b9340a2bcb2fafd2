"""Document quality as a sparse ensemble of readable rules.

A small random forest is grown over statistics of labelled texts. Every path from a root to
a node is a rule, a conjunction of thresholds. A logistic regression with an L1 penalty
weighs the rules and drops most of them. What is left is compiled into one column
expression, so scoring is a plain projection inside the scan of the documents.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import body, labelled_sample, packed

SAMPLE_DOCUMENTS = 20_000
TREES, DEPTH = 8, 3
PENALTY = 0.002

Condition = tuple[str, bool, float]  # statistic, above the threshold or not, threshold


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text. Shares refer to its characters or words; all are 0 for empty texts."""
    chars = F.greatest(F.char_length(text), F.lit(1))
    words = F.split(text, r"\s+")

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / chars

    return {
        "chars": F.char_length(text).cast("double"),
        "word_chars": F.char_length(text) / F.size(words),
        "distinct_words": F.when(text == "", 0.0).otherwise(F.size(F.array_distinct(words)) / F.size(words)),
        "capitals": share("[A-Z]"),
        "symbols": share("[#$%&*|<>{}~^]"),
        "exclamations": share("!"),
        "digits": share("[0-9]"),
        "stops": share("[.,;:?]"),
        "line_breaks": share("\n"),
    }


def paths(tree: str) -> set[tuple[Condition, ...]]:
    """The conditions from the root to every node, read from a tree's printed form, in which
    each condition stands one blank deeper than the one above it."""
    found, above = set(), []
    for line in tree.splitlines():
        match = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if match:
            depth, feature, sign, threshold = match.groups()
            above = [c for c in above if c[0] < len(depth)] + [(len(depth), (int(feature), sign == ">", float(threshold)))]
            found.add(tuple(sorted({c for _, c in above})))
    return found


def holds(rule: tuple[Condition, ...], names: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(names[f]) > t if above else F.col(names[f]) <= t for f, above, t in rule])


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = SAMPLE_DOCUMENTS,
        id_col: str = "doc_id", text_col: str = "text") -> tuple[float, list[tuple[float, tuple[Condition, ...]]]]:
    """The intercept and the weighted rules, from at most about ``most`` labelled documents.
    With labels of one class only there are no rules, and the intercept says which class."""
    names = list(statistics(F.lit("")))
    sample = labelled_sample(docs, labels, label, most, id_col, text_col)
    stats = sample.select(F.col("label").cast("double").alias("label"), *[c.alias(n) for n, c in statistics(F.col("text")).items()])
    stats = materialize(stats, "quality-statistics")
    sizes = {int(r["label"]): r["count"] for r in stats.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return (5.0 if 1 in sizes else -5.0 if 0 in sizes else 0.0), []
    # Both classes weigh the same, so that the score doesn't lean to the more common one.
    share = F.when(F.col("label") == 1, sum(sizes.values()) / (2 * sizes[1])).otherwise(sum(sizes.values()) / (2 * sizes[0]))
    table = VectorAssembler(inputCols=names, outputCol="features").transform(stats.withColumn("share", share))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, weightCol="share", seed=7).fit(table)
    rules = sorted(set().union(*[paths(tree.toDebugString) for tree in forest.trees]))
    if not rules:
        return 0.0, []
    marks = stats.select("label", share.alias("share"), *[holds(r, names).cast("double").alias(f"r{k}") for k, r in enumerate(rules)])
    marks = VectorAssembler(inputCols=[f"r{k}" for k in range(len(rules))], outputCol="features").transform(marks)
    marks = marks.select("label", "share", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, weightCol="share", maxIter=40).fit(marks)
    return float(lasso.intercept), [(float(w), r) for w, r in zip(lasso.coefficients, rules) if w]


def score_of(model: tuple[float, list]) -> Column:
    """The model as a column over statistics: the probability of good quality."""
    intercept, rules = model
    names = list(statistics(F.lit("")))
    total = reduce(lambda a, b: a + b, [F.when(holds(r, names), w).otherwise(0.0) for w, r in rules], F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def score(docs: DataFrame, model: tuple[float, list], text_col: str = "text") -> DataFrame:
    """(row, score): every row of ``docs`` as a struct with its probability of good quality.
    Only the text counts. A missing text scores as an empty one."""
    rows = packed(docs, **statistics(body(text_col)))
    return rows.select("row", score_of(model).alias("score"))
