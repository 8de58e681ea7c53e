import ast

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reelframe.functions.lists import LIST_FIELDS, list_size, parse_records, plain_records, record_tokens
from reelframe.operators.lists import indicators_long, list_tokens_long, top_k_vocabulary, vocabulary
from reelframe.plans import lists


def _tokens(spark, texts, field="name"):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    recs = parse_records(F.col("t"), [field])
    rows = df.select("i", record_tokens(recs, field).alias("tok"), list_size(recs).alias("n")).orderBy("i").collect()
    return [(r.tok, r.n) for r in rows]


def test_list_text_edge_cases(spark):
    # Made-up list cells covering quotes, None inside names, escapes and broken text.
    got = _tokens(spark, [
        """[{'name': "O'Neil"}]""",
        """[{'name': 'None of: None, them', 'p': None}]""",
        """[{'name': 'a\\xa0b'}]""",
        "[]",
        "junk",
        """[{'name': 'Comed\\x""",
        """[{'name': 'It\\'s "x"', 'flag': True, 'v': -1.5}]""",
        """[{'id': 1}, {'name': 'k'}]""",
        """[{'name': 'a'}] trailing""",
    ])
    assert got == [
        (["O'Neil"], 1),
        (["None of: None, them"], 1),
        (["a\xa0b"], 1),
        ([], 0),
        (None, None),
        (None, None),
        (['It\'s "x"'], 1),
        (["k"], 2),
        (None, None),
    ]


def _python_tokens(text, field):
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return None
    if not isinstance(value, list) or not all(isinstance(e, dict) for e in value):
        return None
    return [e.get(field) for e in value]


def test_parser_matches_python_literals(spark, sf01, odd):
    for data_dir in (sf01, odd):
        for table in ("film_train", "film_test"):
            path = f"{data_dir}/{table}.parquet"
            exprs = [F.col("id")] + [
                F.transform(parse_records(F.col(c), [f]), (lambda ff: lambda r: r[ff])(f)).alias(c)
                for c, f in LIST_FIELDS.items()
            ]
            got = spark.read.parquet(path).select(*exprs).collect()
            raw = pq.read_table(path).to_pylist()
            for g, r in zip(got, raw):
                for c, f in LIST_FIELDS.items():
                    assert g[c] == _python_tokens(r[c], f), (table, r["id"], c)


def test_top_k_counts_occurrences_and_breaks_ties_by_token(spark):
    df = spark.createDataFrame(
        [(1, "[{'name': 'b'}, {'name': 'b'}]"), (2, "[{'name': 'a'}]"), (3, "[{'name': 'c'}]")],
        "id long, genres string")
    top = top_k_vocabulary(vocabulary(list_tokens_long(df, {"genres": "name"})), {"genres": 2})
    assert [(r.token, r.n, r.rank) for r in top.orderBy("rank").collect()] == [("b", 2, 1), ("a", 1, 2)]


def test_list_sizes_use_each_row(spark, sf01):
    out = lists.film_list_sizes(spark, sf01)
    assert out.count() == out.select("id").distinct().count()
    rows = {r.id: r for r in out.collect()}
    raw = {r["id"]: r for r in pq.read_table(f"{sf01}/film_train.parquet").to_pylist()}
    for i, r in raw.items():
        toks = _python_tokens(r["cast"], "name")
        assert rows[i].size_cast == (None if toks is None else len(toks))


def test_parse_report_balances(spark, odd):
    for r in lists.film_list_parse_failures(spark, odd).collect():
        assert r.parsed + r.failed == r.cells
        assert r.empty <= r.parsed


def test_top_k_indicators_match_a_direct_count(spark, odd):
    from collections import Counter

    from reelframe.functions.lists import TOP_K

    films = {}
    for t in ("film_train", "film_test"):
        for r in pq.read_table(f"{odd}/{t}.parquet").to_pylist():
            films.setdefault(r["id"], r)
    want = {}
    for c, k in TOP_K.items():
        f = LIST_FIELDS[c]
        cells = {i: [t for t in (_python_tokens(r[c], f) or []) if t is not None] for i, r in films.items()}
        counts = Counter(t for ts in cells.values() for t in ts)
        for t, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]:
            for i, ts in cells.items():
                want[(i, f"{c}={t}")] = int(t in ts)
    got = {(r.id, r.feature): r.value for r in lists.top_k_indicators(spark, odd).collect()}
    assert got == want


def test_text_that_only_resembles_a_list_fails(spark):
    # Made-up cells; the escape stands for a character beyond the basic plane.
    cells = ["[{'name': 'a'}] x]", "[{'name': 'a'}] [{'name': 'b'}]", "[{'name': 'a'}, None]", "[{'name': null}]",
             "[{'name': 'a'},]", "[{'name': '\\U0001f600x'}]", "[{'name': 'x, ]'}, {'name': None}]"]
    assert _tokens(spark, cells) == [(None, None)] * 4 + [(["a"], 1), (["\U0001f600x"], 1), (["x, ]"], 2)]


def test_indicators_of_a_large_vocabulary(spark):
    vocab = spark.range(60_000).selectExpr("cast(id as string) as token")
    df = spark.createDataFrame([(1, ["7", "59999"]), (2, None)], "id int, tags array<string>")
    out = indicators_long(df, "tags", vocab)
    assert out.count() == 120_000
    assert sorted(r.feature for r in out.where("value = 1").collect()) == ["tags=59999", "tags=7"]


def test_top_k_keeps_few_rows_per_task(spark, sf01):
    plan = lists.film_top_k_vocabulary(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_plain_cells_are_read_like_all_others(spark, odd):
    # Made-up cells; the last ones are not plain and are left to the full parser.
    cells = ["[]", "[{'id': 1, 'name': 'a'}, {'name': \"O'Neil, {'name': 'b'}\", 'p': None}]", "[{'id': -1.5}, {'name': None}, {'name': 'a\\'b\\xa0'}]",
             None, "", "[", "[{'name': 'a'}, ]", "[{'name': 'a'}] x", "[{'name': 'a'}]\n", "[{'name': 7}]", "[{'name': 'a', 'name': 'b'}]", "[{'name': '\\U0001f600'}]", "[{}]"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, t string")
    got = df.select("t", plain_records(F.col("t"), "name").alias("plain"), parse_records(F.col("t"), ["name"]).alias("full")).orderBy("i").collect()
    assert [r.plain == r.full for r in got[:3]] == [True] * 3 and all(r.plain is None for r in got[3:])
    for table in ("film_train", "film_test"):
        films = spark.read.parquet(f"{odd}/{table}.parquet")
        for c, f in LIST_FIELDS.items():
            both = films.select(plain_records(F.col(c), f).alias("plain"), parse_records(F.col(c), [f]).alias("full")).where("plain is not null")
            assert both.where("not (plain <=> full)").count() == 0 < both.count(), (table, c)
