"""The quality classifier: accuracy on texts it has not seen, its rules, and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from fleetscope.llm import quality

SCHEMA = "doc_id long, text string, score string, words int, row string"


def made_up(pick, good):
    words = [pick.choice(["river", "stone", "walks", "quietly", "under", "blue", "an", "old"]) + pick.choice("abcde") for _ in range(pick.randint(8, 60))]
    return " ".join(words) + "." if good else pick.choice([" ".join(w + "$$%" for w in words), " ".join(words).upper(), " ".join(words[:1] * 40)])


@pytest.fixture(scope="module")
def tables(spark):
    pick = random.Random(4)
    marks = [(i, int(pick.random() < 0.7)) for i in range(600)]
    docs = [(i, made_up(pick, good), "old", 1, "r") for i, good in marks]
    labels = [*marks, (5, None), (None, 1), (9999, 0)]
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_texts_are_told_apart(tables):
    docs, labels = tables
    model = quality.fit(quality.labelled_statistics(docs, labels))
    assert 0 < len(model.rules) <= quality.TREES * (2 ** (quality.DEPTH + 1) - 2)
    right = quality.score(docs.where(quality.held_out()), model).join(labels, "doc_id").where(
        (F.col("score") >= 0.5) == (F.col("quality") == 1))
    assert right.count() >= 0.97 * docs.where(quality.held_out()).count()
    # held-out labels have no influence
    flipped = labels.withColumn("quality", F.when(quality.held_out(), 1 - F.col("quality")).otherwise(F.col("quality")))
    assert quality.fit(quality.labelled_statistics(docs, flipped)) == model


def test_scores_equal_the_rules_by_hand(tables):
    docs, _ = tables
    model = quality.RuleModel(0.5, (quality.Rule((("words", ">", 20.0), ("upper_share", "<=", 0.5)), 1.0),
                                    quality.Rule((("symbol_share", ">", 0.1),), -2.0)))
    for row in quality.score(docs, model).limit(50).collect():
        text = row["text"]
        odds = 0.5 + (len(text.split()) > 20 and sum(c.isupper() for c in text) <= len(text) / 2) - 2 * (
            sum(c in "$%" for c in text) > len(text) / 10)
        assert row["score"] == pytest.approx(1 / (1 + 2.718281828459045 ** -odds))


def test_rules_are_the_paths_of_the_trees():
    forest = """  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 1 <= 2.0E-4)
      Predict: 0.0
     Else (feature 1 > 2.0E-4)
      Predict: 1.0
    Else (feature 0 > 0.5)
     Predict: 1.0
  Tree 1 (weight 1.0):
    Predict: 1.0
  Tree 2 (weight 1.0):
    If (feature 0 <= 0.5)
     Predict: 0.0
    Else (feature 0 > 0.5)
     Predict: 1.0
"""
    low, high = ("a", "<=", 0.5), ("a", ">", 0.5)
    assert [r.conditions for r in quality.tree_rules(forest, ["a", "b"])] == [
        (low,), (low, ("b", "<=", 2e-4)), (low, ("b", ">", 2e-4)), (high,)]


def test_odd_rows_and_empty_tables(spark, tables):
    docs, labels = tables
    model = quality.fit(quality.labelled_statistics(docs, labels))
    odd = spark.createDataFrame([(1, None, "", 0, ""), (1, "", "", 0, ""), (None, " \n\t", "", 0, ""), (2, "word " * 300_000, "", 0, "")] * 2, SCHEMA)
    scored = quality.score(odd, model)
    assert scored.columns == ["doc_id", "text", "words", "row", "score"]
    assert [0 <= r["score"] <= 1 for r in scored.collect()] == [True] * 8
    nothing = docs.limit(0)
    assert quality.score(nothing, model).count() == 0
    assert quality.fit(quality.labelled_statistics(nothing, labels)) == quality.RuleModel(0.0)
    assert quality.fit(quality.labelled_statistics(docs, labels.where("quality = 1"))) == quality.RuleModel(5.0)
