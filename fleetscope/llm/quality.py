"""A text quality classifier made of readable rules.

Shallow trees are grown over statistics of labelled texts.  Every path from a root is one
rule, a conjunction of thresholds.  A logistic regression with a lasso penalty weighs the
rules and drops most of them.  What is left is a Spark expression over the statistics, so
scoring needs neither a Python worker nor a model file.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.tables import read, saved

MAX_LABELLED = 10_000
THRESHOLD = 0.5
TREES = 20
DEPTH = 3
LASSO = 0.002

Condition = tuple[str, str, float]


STATISTICS = ["words", "word_length", "upper_share", "digit_share", "symbol_share", "stop_share", "distinct_words", "distinct_lines"]


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`row`, a struct of all columns but an old `score`, and what the rules look at, for every row.

    A null text counts as empty; shares of nothing are 0.
    """
    def length_of(pattern: str) -> Column:
        return F.length(F.regexp_replace("_text", f"[^{pattern}]+", ""))

    def share(part: Column, whole: str) -> Column:
        return F.coalesce(part / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0)).cast("double")

    texts = docs.select(F.struct(*[c for c in docs.columns if c.lower() != "score"]).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    split = texts.select("row", "_text", F.length("_text").alias("_length"), F.split("_text", "\n").alias("_lines"),
                         F.array_remove(F.split(F.lower("_text"), r"[\x20\x09-\x0D]+"), "").alias("_words"))
    sized = split.withColumns({"_n_words": F.size("_words"), "_n_lines": F.size("_lines")})
    return sized.select(
        "row",
        F.col("_n_words").cast("double").alias("words"),
        share(F.col("_length"), "_n_words").alias("word_length"),
        share(length_of(r"\p{Lu}"), "_length").alias("upper_share"),
        share(length_of("0-9"), "_length").alias("digit_share"),
        share(F.length(F.regexp_replace("_text", r"[\p{L}\p{M}0-9\s.,]+", "")), "_length").alias("symbol_share"),
        share(length_of(".,"), "_n_words").alias("stop_share"),
        share(F.size(F.array_distinct("_words")), "_n_words").alias("distinct_words"),
        share(F.size(F.array_distinct("_lines")), "_n_lines").alias("distinct_lines"))


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds, and what it adds to the log-odds of good quality."""

    conditions: tuple[Condition, ...]
    weight: float = 0.0

    def holds(self) -> Column:
        return reduce(and_, [F.col(name) <= limit if sign == "<=" else F.col(name) > limit
                             for name, sign, limit in self.conditions])


@dataclass(frozen=True)
class RuleModel:
    bias: float
    rules: tuple[Rule, ...] = ()

    def score(self) -> Column:
        """The probability of good quality, as an expression over the statistics."""
        odds = sum((F.when(r.holds(), r.weight).otherwise(0.0) for r in self.rules), F.lit(self.bias))
        return 1 / (1 + F.exp(-odds))


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """The distinct rules of a described forest: the path to every node below a root."""
    rules, path = {}, []
    for indent, number, sign, limit in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", description, re.M):
        path = [step for step in path if step[0] < len(indent)] + [(len(indent), (names[int(number)], sign, float(limit)))]
        # the order of the conditions does not matter
        rules.setdefault(frozenset(step[1] for step in path), Rule(tuple(step[1] for step in path)))
    return list(rules.values())


def held_out() -> Column:
    """Whether a row is kept from learning, to measure with: a third of all ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def labelled_statistics(docs: DataFrame, labels: DataFrame, label: str = "quality",
                        max_rows: int = MAX_LABELLED) -> DataFrame:
    """`label` (0.0 or 1.0) and the statistics of the texts to learn from.

    These are up to `max_rows` labelled rows, in the order of a hash of their id.  Rows that
    `held_out` marks are never used, and a document with both labels counts as 1.
    """
    marked = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max(F.col(label).cast("double")).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # one text for each id, in a fixed order, so that learning again gives the same model
    known = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id")
    return (with_statistics(known).select("row.doc_id", "row.label", *STATISTICS)
            .groupBy("doc_id").agg(F.min(F.struct("label", *STATISTICS)).alias("least"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("least.*"))


def fit(rows: DataFrame, trees: int = TREES, depth: int = DEPTH, lasso: float = LASSO, seed: int = 11) -> RuleModel:
    """Learn rules and weights from the columns `label` and the statistics.

    With no rows the model scores every text 0.5; with one label only, near that one.
    """
    rows = saved(rows.coalesce(1), "quality-rows")
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("good")).first()
    if not counts["n"] or counts["good"] in (0, counts["n"]):
        return RuleModel(0.0 if not counts["n"] else 5.0 if counts["good"] else -5.0)
    points = rows.select("label", array_to_vector(F.array(*STATISTICS)).alias("point"))
    forest = RandomForestClassifier(featuresCol="point", labelCol="label", numTrees=trees, maxDepth=depth,
                                    featureSubsetStrategy="onethird", seed=seed).fit(points)
    rules = tree_rules(forest.toDebugString, STATISTICS)
    if not rules:
        return RuleModel(0.0)
    held = rows.select("label", array_to_vector(F.array(*[r.holds().cast("double") for r in rules])).alias("rules"))
    lines = LogisticRegression(featuresCol="rules", labelCol="label", elasticNetParam=1.0, regParam=lasso,
                               maxIter=50, tol=1e-4).fit(held)
    weighted = [Rule(r.conditions, float(w)) for r, w in zip(rules, lines.coefficients.toArray()) if w]
    return RuleModel(float(lines.intercept), tuple(weighted))


def score(docs: DataFrame, model: RuleModel, text_col: str = "text") -> DataFrame:
    """Add `score`, the probability that a text is of good quality, to every row, replacing an older one.

    Nothing but the text is looked at.  A null or empty text is scored by its statistics,
    which are all 0.  An empty table stays empty.
    """
    return with_statistics(docs, text_col).select("row.*", model.score().alias("score"))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score and verdict of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = fit(labelled_statistics(docs, read(spark, folder, "labels")))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
