import random
from collections import defaultdict

from reelframe.llm import mixing


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, copies long")


def test_excess_is_shared_again_by_weight():
    got = mixing.share_out([("a", 10), ("b", 100), ("c", 100), (None, 0)])
    assert got[0].target == 30 and got[3].target == 0
    assert abs(got[1].target - 120) < 1e-9 and abs(got[2].target - 60) < 1e-9


def test_sources_meet_their_targets(spark):
    rnd = random.Random(3)
    rows = [(i, "w " * int(rnd.lognormvariate(3, 1.2)), "abcdefg"[min(i % 11, 6)], "x", 1) for i in range(1500)]
    rows += [(9000 + i, "copy of a text", "a", "x", 1) for i in range(700)]
    rows += [(8000, None, "b", None, None), (8001, "", None, None, None), (8002, "one two", None, None, None), (None, "no id", "a", None, None)]
    docs = _docs(spark, rows)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    words = {i: len((t or "").split()) for i, t, *_ in rows}
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    source = {i: s for i, _, s, *_ in rows}
    for r in got:
        assert r["size"] == words[r.doc_id] and 0 <= r.taken <= 3 * r["size"] and r.taken == r.copies * r["size"]
        taken[source[r.doc_id]] += r.taken
        size[source[r.doc_id]] += r["size"]
        target[source[r.doc_id]] = r.target
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6 * sum(size.values())
    for s in size:
        assert abs(taken[s] - target[s]) <= 2, (s, taken[s], target[s])
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))


def test_mix_keeps_the_length_of_texts(spark):
    # Source a has short texts and five times the weight; the tilt makes up for it.
    rows = [(i, "w " * (5 + i % 40), "a", None, None) for i in range(400)]
    rows += [(1000 + i, "w " * (20 + i % 400), "b", None, None) for i in range(400)]
    got = mixing.mix_sources(_docs(spark, rows)).collect()
    a = [r for r in got if r.doc_id < 1000]
    short, long = [r for r in a if r["size"] < 20], [r for r in a if r["size"] >= 30]
    assert sum(r.copies for r in short) / len(short) <= sum(r.copies for r in long) / len(long)


def test_sources_of_very_different_lengths_meet_their_targets(spark):
    # Books, short messages and web pages with 20%, 20% and 60% of all words; the texts are made up.
    rows = [(i, "w " * 20_000, "a", None, None) for i in range(5)]
    rows += [(1000 + i, "w " * 10, "b", None, None) for i in range(10_000)]
    rows += [(20_000 + i, "w " * (150 if i % 5 else 600), "c", None, None) for i in range(1250)]
    got = mixing.mix_sources(_docs(spark, rows)).collect()
    for first, last, share in ((0, 1000, 0.6), (1000, 20_000, 0.8 / 3), (20_000, 30_000, 0.4 / 3)):
        part = [r for r in got if first <= r.doc_id < last]
        assert abs(part[0].target - share * 500_000) < 1
        assert abs(sum(r.taken for r in part) - part[0].target) <= 75
    pages = [r for r in got if r.doc_id >= 20_000]
    rate = lambda size: sum(r.taken for r in pages if r["size"] == size) / sum(r["size"] for r in pages if r["size"] == size)
    assert rate(600) > 0.5 * rate(150)


def test_no_documents(spark):
    assert mixing.mix_sources(_docs(spark, [])).collect() == []
    assert [r.taken for r in mixing.mix_sources(_docs(spark, [(1, None, "a", None, None)])).collect()] == [0]
