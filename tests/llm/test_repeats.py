import random

import numpy as np
import pytest

from reelframe.llm import repeats


def _brute(rows, length):
    seen, covered = {}, {}
    for i, text in rows:
        w = (text or "").lower().split()
        for a in range(len(w) - length + 1):
            seen.setdefault(tuple(w[a : a + length]), set()).add(i)
    for i, text in rows:
        w = (text or "").lower().split()
        for a in range(len(w) - length + 1):
            if i is not None and len(seen[tuple(w[a : a + length])] - {None}) > 1:
                covered.setdefault(i, set()).update(range(a, a + length))
    return covered


def test_minimisers_are_the_least_of_some_window():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**63, 300).astype(np.uint64)
    want = {a + int(np.argmin(hashes[a : a + 13])) for a in range(300 - 12)}
    assert set(repeats._minimisers(hashes, 13).tolist()) == want


@pytest.mark.parametrize("partitions", [1, 7])
def test_equals_brute_force(spark, partitions):
    rnd = random.Random(1)
    word = lambda: rnd.choice("abcdefghij") + rnd.choice("klmnopqrst") + rnd.choice("uvwxyz")
    text = lambda n: [word() for _ in range(n)]
    shared = [text(n) for n in (50, 51, 49, 60, 120, 300)]
    rows = []
    for i in range(120):
        parts = text(rnd.randrange(80))
        for _ in range(rnd.randrange(3)):
            passage = rnd.choice(shared)
            cut = rnd.randrange(20) if rnd.random() < 0.3 else 0
            parts += passage[cut:] + text(rnd.randrange(40))
        rows.append((i, " ".join(parts)))
    own = text(70)
    rows += [(200, " ".join(own + own)), (201, None), (202, ""), (203, "one two"), rows[3], (None, rows[4][1]), (204, rows[5][1].upper())]
    rows += [(300 + i, " ".join(shared[3])) for i in range(80)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, place int").repartition(partitions)
    covered = {}
    for r in repeats.repeated_passages(docs).collect():
        assert not covered.get(r.doc_id, set()) & set(range(r.start_word, r.end_word))
        covered.setdefault(r.doc_id, set()).update(range(r.start_word, r.end_word))
    assert covered == _brute(rows, 50)


@pytest.mark.parametrize("sizes", [(60, 3000), (3000, 60)])
def test_long_runs_of_one_word_are_found_whole(spark, sizes):
    # All windows have one hash, and those of the long text spread over several partitions.
    # Two equal random texts put other hashes before and after it.
    rnd = random.Random(2)
    other = " ".join(str(rnd.random()) for _ in range(3000))
    texts = ["la " * n for n in sizes] + [other, other]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        got = repeats.repeated_passages(docs).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, got)) == [(i, 0, n) for i, n in enumerate([*sizes, 3000, 3000])]


def test_no_documents(spark):
    assert repeats.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
