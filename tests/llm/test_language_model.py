import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reelframe.llm import language_model


def _score(spark, train, held):
    rows = [(i, t, True) for i, t in enumerate(train)] + [(10_000 + i, t, False) for i, t in enumerate(held)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, learn boolean, score double").repartition(3)
    got = {r.doc_id: r for r in language_model.text_scores(docs, F.col("learn")).collect()}
    assert len(got) == len(rows)
    return got


def _tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def test_counts_and_base_equal_a_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)
    rnd = random.Random(1)
    text = lambda: " ".join(rnd.choice(["The", "the", "cat", "dog", "é", "x" * rnd.randrange(1, 9)]) for _ in range(rnd.randrange(40)))
    train, held = [text() for _ in range(200)] + [None, ""], [text() for _ in range(30)] + ["never seen before", None]
    got = _score(spark, train, held)
    counts = Counter(t for x in train for t in _tokens(x))
    n, v = sum(counts.values()), len(counts)
    for i, x in [*enumerate(train), *enumerate(held, 10_000)]:
        own = _tokens(x)
        base = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own)
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_chances_equal_a_direct_computation(spark):
    # Every pair occurs once, so each takes exactly one table and no seating is left to chance.
    got = _score(spark, ["a b c d"], ["a b", "c", "new b"])
    d, s, d0, s0 = language_model.DISCOUNT, language_model.STRENGTH, language_model.ROOT_DISCOUNT, language_model.ROOT_STRENGTH
    follows = {None: "a", "a": "b", "b": "c", "c": "d", "d": None}
    new = (s0 + d0 * 5) / 6
    def chance(context, word):
        parent = ((1 - d0) * (word in follows) + new) / (5 + s0)
        if context not in follows:
            return parent
        return ((1 - d) * (follows[context] == word) + (s + d) * parent) / (1 + s)
    for c in (*follows, "new"):
        assert math.isclose(sum(chance(c, w) for w in (*follows, "new")), 1)
    for i, text in enumerate((["a", "b"], ["c"], ["new", "b"])):
        want = sum(math.log10(chance(*pair)) for pair in zip([None, *text], [*text, None]))
        assert math.isclose(got[10_000 + i].score, want, rel_tol=1e-9)


def test_the_whole_previous_word_is_the_context(spark):
    # Made-up words that begin and end alike; each is followed by one of its own four.
    rnd = random.Random(7)
    vocabulary = [f"x{a}{b}x" for a in "abcdefgh" for b in "ijklm"]
    follows = {w: rnd.sample(vocabulary, 4) for w in vocabulary}
    def text():
        out = [rnd.choice(vocabulary)]
        while len(out) < 30:
            out.append(rnd.choice(follows[out[-1]]))
        return " ".join(out)
    got = _score(spark, [text() for _ in range(400)], [text() for _ in range(50)])
    held = [r for i, r in got.items() if i >= 10_000]
    # A word is one of 40 without its context and one of 4 with it.
    assert sum(r.score for r in held) > 0.5 * sum(r.base_score for r in held)


def test_counts_above_32_bits_add_up():
    key = np.array([77], np.int64)
    rows = [{"block": b, "bucket": 0, "parts": [language_model.packed(x) for x in (key, np.array([n]))], "sums": None} for b, n in ((1, 2**32 + 5), (2, 2**33))]
    table = language_model.pa.Table.from_pylist(rows, schema=language_model._ROWS)
    got = language_model.word_totals(table, 0.5, 0).to_pylist()
    assert [language_model.unpacked(r["parts"][0]).tolist() for r in got[:2]] == [[3 * 2**32 + 5]] * 2 and got[2]["sums"][0] == 3 * 2**32 + 5


def test_scores_do_not_depend_on_the_number_of_buckets(spark, monkeypatch):
    # Half of all words are "the", after many contexts; "9" is a context never seen.
    rnd = random.Random(9)
    word = lambda: rnd.choice("bcdfg") + rnd.choice("hjklm") + rnd.choice("abcdfghijklmnopqrstuvwxyz")
    train = [" ".join(f"{word()} the" for _ in range(20)) for _ in range(150)]
    scores = []
    for size in (1 << 20, 1500):
        monkeypatch.setattr(language_model, "BLOCK_BYTES", size)
        got = _score(spark, train, ["9 the", "9 9"])
        scores.append(got[10_000].score - got[10_001].score)
    assert abs(scores[0] - scores[1]) < 0.1, scores


def test_seating_opens_as_many_tables_as_one_by_one():
    rng = np.random.default_rng(3)
    def slowly(n, pull):
        tables = 1
        for i in range(1, n):
            tables += rng.random() < pull / (pull + i - 0.7 * tables)
        return tables
    for n, pull in ((5, 2.0), (300, 5.0)):
        fast = language_model.seat(np.full(3000, n), np.full(3000, pull), 0.7, rng).mean()
        slow = np.mean([slowly(n, pull) for _ in range(3000)])
        assert abs(fast - slow) < 0.06 * slow


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.text_scores(docs, F.lit(True)).collect() == []
    one = language_model.text_scores(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(False)).collect()
    assert (one[0].n_tokens, one[0].n_known, one[0].train_tokens) == (3, 0, 0) and one[0].score == 0
