"""Near duplicates against brute force on made-up texts: chains, shared passages and colliding words."""

import random

import pytest

from fleetscope.llm import near_dedup
from fleetscope.llm.passage_dedup import remove_repeated_passages


def groups(texts, percent):
    sets = [{tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
            for words in ((text or "").lower().split() for text in texts)]
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and part[i] != part[j]:
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    return part


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_brute_force(spark, percent):
    pick = random.Random(percent)
    word = lambda: "".join(pick.choice("abcdefghij") for _ in range(6))
    passage, texts = [word() for _ in range(300)], [None, "", "one two", "One  two"]
    texts += [" ".join(passage + [word() for _ in range(70)]) for _ in range(60)]         # alike, but not similar enough
    chain = [word() for _ in range(200)]
    for step in range(25):                                                                # each is close to the next one only
        chain = chain[4:] + [word() for _ in range(4)]
        texts.append(" ".join(chain))
    for _ in range(40):                                                                   # copies with a few words changed
        copy = list(passage)
        for _ in range(pick.randint(0, 3)):
            copy[pick.randrange(300)] = word()
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, similar_percent=percent).orderBy("doc_id").collect()
    assert [r["component_id"] for r in found] == groups(texts, percent)


def test_pairs_grow_with_the_texts_that_share_a_passage(spark):
    pick = random.Random(1)
    word = lambda: "".join(pick.choice("abcdefghij") for _ in range(6))
    passage = " ".join(word() for _ in range(200))
    rows = [(i, f"{passage} {' '.join(word() for _ in range(90))}") for i in range(200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    apart = texts.selectExpr("doc_id as id", "286L as size", "array(0L, 0L, 0L, 0L) as bits", "doc_id as part")
    assert near_dedup._sharing_rare_shingles(apart, texts, 85).count() <= 200


def test_copies_that_are_not_similar_enough_are_told_apart_before_their_texts_are_compared(spark):
    pick = random.Random(2)
    word = lambda: "".join(pick.choice("abcdefghij") for _ in range(6))
    base, rows = [word() for _ in range(290)], []
    for i in range(150):                                                                  # four words changed in each, so pairs are about 75 % alike
        copy = list(base)
        for place in pick.sample(range(5, 285, 10), 4):
            copy[place] = word()
        rows.append((i, " ".join(copy)))
    rows += [(150, " ".join(base)), (151, " ".join(base[1:]))]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    apart = texts.selectExpr("doc_id as id", "286L as size", "array(0L, 0L, 0L, 0L) as bits", "doc_id as part")
    found = {frozenset(r) for r in near_dedup._sharing_rare_shingles(apart, texts, 85).select("id", "other").collect()}
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in (text.split() for _, text in rows)]
    similar = {frozenset((i, j)) for i in range(152) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])}
    assert similar and similar <= found and len(found) <= 1.2 * len(similar)


def thue_morse(first, second):
    """Two words of 1,024 letters whose polynomials are equal modulo 2**64 for every odd base."""
    return "".join((first, second)[i.bit_count() % 2] for i in range(1024))


def test_colliding_words_are_different(spark):
    a, b = thue_morse("a", "b"), thue_morse("b", "a")
    few = spark.createDataFrame([(1, a), (2, b)], "doc_id long, text string")
    assert {r["component_id"] for r in near_dedup.near_duplicates(few).collect()} == {1, 2}
    words = [f"w{i}" for i in range(60)]
    long = [" ".join(words[:30] + [other] + words[31:]) for other in (a, b)]
    kept = remove_repeated_passages(spark.createDataFrame(list(enumerate(long)), "doc_id long, text string"))
    assert [r["n_removed"] for r in kept.select("n_removed").collect()] == [0, 0]
