import random

import numpy as np
import pyarrow as pa

from reelframe.llm import languages, quality_model
from reelframe.llm.words import slices

# Made-up languages: words are drawn from syllables of their own, which close relatives mostly share.
SYLLABLES = {"en": "the ing and ou th er", "de": "the und sch ung ei er", "fr": "le que eau oi re ent", "es": "el que ado ci re os"}


def _text(rnd, lang, words):
    return " ".join("".join(rnd.choices(SYLLABLES[lang].split(), k=rnd.randrange(1, 4))) for _ in range(words))


def test_unseen_texts_get_their_language(spark):
    rnd = random.Random(2)
    langs = [rnd.choice(list(SYLLABLES)) for _ in range(700)]
    rows = [(i, _text(rnd, lang, rnd.randrange(8, 60)), lang, 1.0) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = languages.fit(docs.where("doc_id < 400"))
    assert model.families.classes == ["germanic", "romance"]
    odd = spark.createDataFrame([(900, None, None, None), (901, "", "en", None), (902, "12 !?", "en", None), (None, "the thing", None, None)], docs.schema)
    got = languages.identify(docs.where("doc_id >= 400").drop("lang").unionByName(odd.drop("lang")), model).collect()
    assert len(got) == 304 and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.doc_id is not None and r.doc_id < 900]
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in held]) > 0.97
    assert [r.lang_pred for r in sorted(got, key=lambda r: r.doc_id or 0) if (r.doc_id or 0) >= 900] == ["und"] * 3
    assert languages.identify(docs.limit(0), model).collect() == []
    assert {r.lang_pred for r in languages.identify(docs, languages.fit(docs.limit(0))).collect()} == {"und"}


def test_short_texts_are_described_in_small_slices():
    batch = pa.RecordBatch.from_arrays([pa.array(["the"] * 1201)], ["text"])
    assert [b.num_rows for b in slices(iter([batch]), most=500)] == [500, 500, 201]


def _bags(rnd, n):
    """Long texts; a bad one has a single passage of shouting."""
    rows = []
    for i in range(n):
        parts = [_text(rnd, "en", 100) for _ in range(rnd.randrange(1, 6))]
        good = rnd.random() < 0.6
        if not good:
            parts[rnd.randrange(len(parts))] = _text(rnd, "en", 100).upper().replace(" ", "!! ")
        rows.append((i, " ".join(parts), int(good)))
    return rows


def test_one_bad_passage_decides(spark):
    rows = _bags(random.Random(3), 900)
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows], "doc_id long, text string, label double")
    labels = spark.createDataFrame([(i, q, None) for i, _, q in rows if i < 600] + [(5000, None, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    model = quality_model.fit(docs, labels)
    odd = spark.createDataFrame([(5001, None, None), (5002, "", None), (None, "a b", None)], docs.schema)
    got = quality_model.score(docs.where("doc_id >= 600").unionByName(odd), model).collect()
    assert len(got) == 303 and all(0 <= r.quality_score <= 1 for r in got)
    held = [r for r in got if r.doc_id is not None and r.doc_id < 5000]
    assert np.mean([(r.quality_score >= 0.5) == rows[r.doc_id][2] for r in held]) > 0.95
    assert quality_model.score(docs.limit(0), model).collect() == []
    blank = quality_model.fit(docs, labels.limit(0))
    assert {r.quality_score for r in quality_model.score(docs.limit(5), blank).collect()} == {0.5}


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    model = quality_model.AttentionModel()
    x, first, label = rng.normal(size=(9, quality_model.WIDTH)), np.array([0, 2, 3, 9]), np.array([1.0, 0.0, 1.0])
    loss = lambda: -np.mean(np.log(np.where(label == 1, s := model._forward(x, first)["score"], 1 - s)))
    for name, grad in model._gradients(x, first, label).items():
        place = tuple(rng.integers(0, n) for n in model.p[name].shape)
        model.p[name][place] += 1e-5
        above = loss()
        model.p[name][place] -= 2e-5
        assert abs((above - loss()) / 2e-5 - grad[place]) < 1e-6, name
        model.p[name][place] += 1e-5


def test_passages_cover_whole_texts():
    x, first = quality_model.passages(pa.array(["a " * 250, "", None, "b"]))
    assert np.diff(first).tolist() == [3, 1, 1, 1] and x[3:5, -1].tolist() == [1, 1]
