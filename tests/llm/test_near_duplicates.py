import random

from reelframe.llm import near_duplicates


def _shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def _brute(rows, width, percent):
    sets = {i: _shingles(t, width) for i, t in rows if i is not None}
    root = {i: i for i in sets}
    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


def _rows():
    rnd = random.Random(8)
    word = lambda: rnd.choice("abcdefghij") + rnd.choice("klmnopqrst") + rnd.choice("uvwxyz")
    rows = []
    for size in (4, 9, 40, 150, 400):
        for _ in range(6):
            base = [word() for _ in range(size)]
            for _ in range(rnd.choice([1, 2, 12])):
                copy = list(base)
                for _ in range(rnd.randrange(1 + size // 30)):
                    copy[rnd.randrange(size)] = word()
                rows.append(" ".join(copy))
    rnd.shuffle(rows)
    rows = list(enumerate(rows)) + [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "one two"), (906, None)]
    return rows + [rows[0], rows[7]] + [(1000 + i, rows[5][1]) for i in range(100)]


def test_components_equal_brute_force(spark):
    rows = _rows() + [(None, _rows()[2][1])]
    docs = spark.createDataFrame([(i, t, 3) for i, t in rows], "doc_id long, text string, component_id int").repartition(4)
    for width, percent in ((3, 85), (5, 80)):
        want = _brute(rows, width, percent)
        got = near_duplicates.near_duplicates(docs, width, percent).collect()
        assert len(got) == len(rows)
        for r in got:
            if r.doc_id is None:
                assert r.component_id is None and not r.kept
            else:
                assert (r.n_shingles, r.component_id) == want[r.doc_id] and r.kept == (r.component_id == r.doc_id)


def test_one_document_of_each_group_stays(spark):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows] + [(None, "a b c", "x")], "doc_id long, text string, kept string")
    got = near_duplicates.keep_one_of_each(docs)
    assert got.columns == docs.columns
    want = _brute(rows, 5, 80)
    assert sorted(r.doc_id for r in got.where("doc_id is not null").collect()) == sorted({c for _, c in want.values()})
    assert got.where("doc_id is null").count() == 1


def test_no_documents(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
