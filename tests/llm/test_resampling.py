"""Importance resampling against plain Python on small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from fleetscope.llm.resampling import resample

SCHEMA = "doc_id long, text string, score string, rank int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def grams(text, longest, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                        for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, longest, buckets, fewest):
    found = [(doc_id, *grams(text, longest, buckets)) for doc_id, text, *_ in docs]
    s = Counter(b for _, _, features in found for b in features)
    t = Counter(b for _, text, *_ in target for b in grams(text, longest, buckets)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, n_words, features in found:
        weight = sum(gain[b] for b in features) // len(features) if features else 0
        noise = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2 ** 32))), n_words))
    fit = sorted((row for row in rows if row[4] >= fewest), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = fit[:percent * len(fit) // 100]
    ranks = {}
    for rank, row in enumerate(drawn, 1):
        ranks.setdefault(row, []).append(rank)
    return Counter((*row[:4], ranks[row].pop() if ranks.get(row) else None) for row in rows)


@pytest.fixture(scope="module")
def tables(spark):
    pick = random.Random(2)
    words = ["The", "ÄÖ", "ä", "x9", "cat_", "中文", "is", "is", "is", "DOG", "no-go", "\x00", "'"]
    texts = [None, "", " ,. ", "One", "é" * 3000, " ".join(pick.choice(words) for _ in range(400_000))]
    texts += [" ".join(pick.choice(words) for _ in range(pick.randint(1, 40))) for _ in range(300)]
    docs = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(7, texts[7], "x", 1)] * 3 + [(None, texts[5], "x", 1)]
    return docs, [(0, "The DOG is no-go", "", 0), (1, None, "", 0), (2, "中文 is ä", "", 0)]


@pytest.mark.parametrize("longest, percent, buckets", [(1, 10, 10_000), (3, 45, 50), (2, 100, 10_000)])
def test_equals_plain_python(spark, tables, longest, percent, buckets):
    docs, target = (spark.createDataFrame(rows, SCHEMA) for rows in tables)
    got = resample(docs.repartition(5), target, percent=percent, longest=longest, buckets=buckets, fewest_words=5)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == expected(*tables, percent, longest, buckets, 5)


def test_empty_tables(spark, tables):
    docs, nothing = spark.createDataFrame(tables[0], SCHEMA), spark.createDataFrame([], SCHEMA)
    assert resample(nothing, docs).count() == 0
    assert resample(docs, nothing).count() == len(tables[0])
