"""Removal of repeated byte strings against a plain count of all windows, on small made-up texts."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest

from fleetscope.llm.repeat_removal import remove_repeats

SCHEMA = "doc_id long, text string, start long, chunk string"


def expected(texts, length):
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        left = bytes(b for b, g in zip(d, gone) if not g)
        yield len(d), sum(gone), sum(g for g, _ in groupby(gone)), hashlib.sha256(left).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, shared passages in new places, loops, null, empty, short and long ones."""
    pick = random.Random(3)
    some = lambda n: "".join(pick.choice("abcdefgh é中\n") for _ in range(n))
    passage, page = some(260), some(1500)
    texts = [page, page, page[:700] + "x" + page[701:], None, "", "short", some(199), some(200), some(40_000)]
    texts += [some(pick.randint(0, 300)) + passage + some(pick.randint(0, 300)) for _ in range(12)]
    texts += ["a" * 199, "a" * 200, "b" * 201, "c" * 1000, "de" * 101, some(90) * 4, passage[:199], passage[30:230]]
    return texts + [some(400) + texts[8][5000:5300] + some(9)]


@pytest.mark.parametrize("length", [200, 12])
@pytest.mark.parametrize("chunk_bytes", [8 << 20, 5000])
def test_same_bytes_go_as_by_counting(spark, texts, length, chunk_bytes, monkeypatch):
    monkeypatch.setattr("fleetscope.llm.repeat_removal.CHUNK_BYTES", chunk_bytes)
    docs = spark.createDataFrame([(i, text, 0, "x") for i, text in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r for r in remove_repeats(docs, length=length).collect()}
    assert len(got) == len(texts)
    for i, row in enumerate(expected(texts, length)):
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], got[i]["kept_sha256"]) == row
        assert hashlib.sha256(got[i]["kept"]).hexdigest() == row[3]
        assert sum(s["end"] - s["start"] for s in got[i]["spans"]) == row[1]


def test_repeated_and_missing_ids_and_no_rows(spark):
    text = "".join(random.Random(1).choice("abcd ") for _ in range(300))
    docs = spark.createDataFrame([(1, text, 0, ""), (1, text, 0, ""), (None, "z" + text, 0, "")], SCHEMA)
    assert sorted(r["n_bytes"] - r["n_removed"] for r in remove_repeats(docs).collect()) == [0, 0, 1]
    assert remove_repeats(docs.limit(0)).count() == 0
