"""The text operators against plain Python on small made-up rows, odd ones included."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetscope.llm import chat_format, exact_dedup, near_dedup, packing, passage_dedup, source_mix, toxicity, vector_search, warc

SCHEMA = "doc_id long, text string, source string, size string, label string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, null, empty and long texts."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("abcdeéß中") for _ in range(pick.randint(1, 6)))
    base = [word() for _ in range(300)]
    passage = [word() for _ in range(70)]
    texts = [" ".join(base), "  ".join(base) + "\n", " ".join(base[:150] + ["new"] + base[151:]), None, "", " \t\n", "one two"]
    texts += [" ".join([word() for _ in range(pick.randint(5, 90))] + passage + [word() for _ in range(9)]) for _ in range(8)]
    texts += [" ".join(word() for _ in range(pick.choice([3, 60, 900, 9000]))) for _ in range(20)]
    return [(i, text, pick.choice(["a", "a", "b", None]), "x", None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().split()


def test_copies(docs, rows, nothing):
    got = {r["doc_id"]: r for r in exact_dedup.duplicate_groups(docs).collect()}
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(b"".join(words(text)), []).append((-len(text or ""), i))
    for members in groups.values():
        for _, i in members:
            assert (got[i]["keep_id"], got[i]["group_size"]) == (min(members)[1], len(members))
    assert exact_dedup.drop_duplicates(docs).count() == len(groups)
    assert exact_dedup.drop_duplicates(docs).columns == docs.columns
    assert exact_dedup.duplicate_groups(nothing).count() == 0


def test_copies_with_colliding_digests(docs):
    usual = exact_dedup.duplicate_groups(docs).select("doc_id", "keep_id", "group_size").collect()
    collided = exact_dedup.duplicate_groups(docs, digest=lambda content: F.lit("same")).select("doc_id", "keep_id", "group_size")
    assert sorted(usual) == sorted(collided.collect())


def test_near_copies(docs, rows, nothing):
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert got[1] == got[2] == 0
    assert all(got[i] == i for i, *_ in rows if i not in (1, 2))
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_near_copies_from_a_lower_threshold(spark):
    # made-up text of 55 words; one changed word leaves 46 of 56 shingles in common, 82 %
    base = [f"w{i}" for i in range(55)]
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(base[:27] + ["new"] + base[28:]))], "doc_id long, text string")
    assert near_dedup.drop_near_duplicates(docs).count() == 2
    assert [r["doc_id"] for r in corpus_pipeline.remove_near_copies(spark, docs, "").collect()] == [1]


@pytest.mark.parametrize("percent", [80, 85, 95])
def test_sketches_rule_out_hardly_any_similar_pair(percent):
    limit, chance = near_dedup.most_different_bits(percent), (100 - percent) / 200
    lost = sum(math.comb(256, n) * chance ** n * (1 - chance) ** (256 - n) for n in range(limit + 1, 257))
    assert lost < 0.05 * near_dedup.MISSED


def test_passages(docs, rows, nothing):
    first, expected = {}, {}
    for i, text, *_ in rows:
        for k in range(len(words(text)) - 49):
            first.setdefault(tuple(words(text)[k:k + 50]), i)
    for i, text, *_ in rows:
        own, gone = words(text), set()
        for k in range(len(own) - 49):
            if first[tuple(own[k:k + 50])] < i:
                gone |= set(range(k, k + 50))
        left = b" ".join(w for k, w in enumerate(own) if k not in gone)
        expected[i] = (len(own), len(gone), hashlib.sha256(left).hexdigest(), left.decode())
    got = {r[0]: tuple(r[1:]) for r in passage_dedup.remove_repeated_passages(docs).collect()}
    assert got == expected
    assert passage_dedup.remove_repeated_passages(nothing).count() == 0


def test_mix(docs, rows, nothing):
    got = source_mix.mix_sources(docs, block_words=8).collect()
    assert len(got) == len(rows) and all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    for source in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 16
    assert source_mix.mix_sources(nothing).count() == 0


def test_mix_of_many_small_sources(spark):
    pick = random.Random(3)
    # made-up texts: 300 sources, so that a shard holds one document of a source or none
    texts = [(i, " ".join(["w"] * pick.randint(20, 400)), f"site{i % 300:03}") for i in range(9000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    target = {r["source"]: r["target"] for r in source_mix.mix_sources(docs).collect()}
    given = dict.fromkeys(target, 0)
    for r in source_mix.take_mix(docs).collect():
        given[r["source"]] += len(r["text"].split())
    for place in range(3):
        alike = sorted(target)[place::3]
        assert sum(given[s] for s in alike) == pytest.approx(sum(target[s] for s in alike), rel=0.03)
    assert all(abs(given[s] - target[s]) <= 800 for s in target)


def test_mix_of_a_rare_source_of_short_texts(spark):
    # made-up texts: 60 of three words, spread thinly over the shards of a large source
    docs = spark.createDataFrame([(i, "a b c" if i % 200 == 0 else "w " * 50, "rare" if i % 200 == 0 else "usual") for i in range(12000)],
                                 "doc_id long, text string, source string")
    for weights in [(1.0,), (1.0, 5000.0)]:
        rare = [r for r in source_mix.mix_sources(docs, weights=weights).collect() if r["source"] == "rare"]
        assert abs(sum(r["taken"] for r in rare) - rare[0]["target"]) <= 16 and all(r["taken"] <= 9 for r in rare)


def test_mix_targets_of_equal_sources_without_a_name(spark):
    sizes = spark.createDataFrame([("a", 80), (None, 80)], "source string, source_size long")
    assert [r["target"] for r in source_mix.source_targets(sizes, weights=(1.0,)).collect()] == [80.0, 80.0]


def test_mix_gives_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a b " * 32, None), (1, "c d " * 32, None)], "doc_id long, text string, source string")
    assert source_mix.take_mix(docs).count() == 2


def test_packing(docs, rows, nothing):
    got = packing.pack_documents(docs, capacity=512).collect()
    placed, filled = {}, {}
    for r in got:
        placed[r["doc_id"]] = placed.get(r["doc_id"], 0) + r["n_words"]
        if r["sequence"]:
            filled.setdefault(r["sequence"], []).append(r)
    assert placed == {i: len(words(text)) for i, text, *_ in rows}
    assert all(sum(r["n_words"] for r in sequence) <= 512 for sequence in filled.values())
    assert packing.pack_documents(nothing).count() == 0


def test_best_fit_keeps_copies_and_sources_apart():
    bins = packing.best_fit([5, 5, 3, 3, 2], ["a", "a", "b", "b", "b"], [1, 1, 2, 3, 4], 10, places_per_source=1)
    assert bins[0] != bins[1] and len({bins[2], bins[3], bins[4]}) == 3


@pytest.mark.parametrize("text", ["", "<|im_end|>", "a<|im_start|>user\nb", "<\\|x", "<\\\\||", "end<", "\n\n"])
@pytest.mark.parametrize("role", ["user", "", "a\nb", "<|im_end|>", "x\\n"])
def test_chat_turn_reads_back(role, text):
    # made-up turns that imitate control strings
    markup, start, end = chat_format.render(role, text)
    assert [turn[:2] for turn in chat_format.parse(markup)] == [(role, text)]
    assert chat_format.unescape(markup[start:end]) == text


def test_archive_round_trip(spark, tmp_path):
    warc.register(spark)
    # made-up pages; one address tries to add a header line
    pages = spark.createDataFrame([(1, "http://a/\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (4, "http://c", "z" * 300_000)],
                                  "page_id long, url string, html string")
    warc.page_records(pages).write.format("warc").mode("append").save(str(tmp_path / "out"))
    back = spark.read.format("warc").load(str(tmp_path / "out"))
    got = {r["record_id"]: r for r in back.collect()}
    assert got["urn:page:1"]["type"] == "revisit" and got["urn:page:1"]["refers_to"] == "urn:page:2"
    assert got["urn:page:4"]["payload"] == b"z" * 300_000 and got["urn:page:3"]["payload_bytes"] == 0
    assert back.where("type = 'revisit'").count() == 1
    assert spark.read.format("warc").option("payload", "false").load(str(tmp_path / "out")).where("payload is null").count() == 4


def test_vector_search(spark):
    pick = random.Random(2)
    vectors = {i: [pick.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(6)] for i in range(60)}
    odd = [(100, None), (101, [None] * 6), (102, [float("nan")] * 6)]
    table = vector_search.whole_vectors(spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>"))
    got = [tuple(r) for r in vector_search.top_k(table.where("vec_id < 5"), table).collect()]
    whole = {i: [int(256 * x) for x in v] for i, v in vectors.items()}
    expected = []
    for q in range(5):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(got) == expected


def test_toxicity_on_held_out_rows(spark):
    # made-up texts; "vile" marks the toxic ones
    pick = random.Random(1)
    texts = [(i, " ".join(pick.choice(["ab", "cd", "ef", "gh"]) for _ in range(40)) + (" vile" * 3 if i % 3 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in texts], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.train(docs, labels)).withColumn("held_out", toxicity.held_out())
    held = scored.where("held_out and doc_id < 900").collect()
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in held) >= 0.95 * len(held)
    assert scored.where("score between 0 and 1").count() == 602
