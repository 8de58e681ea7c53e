import ast
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelframe.functions.lists import LIST_FIELDS
from reelframe.operators import sparse
from reelframe.operators.clean import fit_modes
from reelframe.plans import full_vocabulary


def _tokens(cell, field):
    try:
        value = ast.literal_eval(cell.strip(" \t"))
        if isinstance(value, list) and all(isinstance(r, dict) for r in value):
            return {str(r[field]) for r in value if r.get(field) is not None}
    except (ValueError, SyntaxError, AttributeError):
        pass
    return set()


def _films(spark, folder, table):
    return list({r.id: r for r in spark.read.parquet(f"{folder}/{table}.parquet").collect()}.values())


@pytest.mark.parametrize("table", ["sf01", "odd"])
def test_correlations_equal_numpy(spark, request, table):
    folder = request.getfixturevalue(table)
    films = [r for r in _films(spark, folder, "film_train") if r.revenue > -1]
    y = np.array([math.log1p(r.revenue) for r in films])
    held = [{f"{c}={t}" for c, f in LIST_FIELDS.items() for t in _tokens(r[c], f)} for r in films]
    got = {r.feature: r for r in full_vocabulary.feature_revenue_correlation(spark, folder).collect()}
    counts = Counter(t for h in held for t in h)
    assert set(got) == {*counts, "budget", "popularity", "runtime"}
    for feature in [*sorted(counts)[::97], *(t for t, _ in counts.most_common(20))]:
        x = np.array([feature in h for h in held], float)
        assert got[feature].films == counts[feature]
        if x.min() == x.max():
            assert got[feature].correlation is None
        else:
            assert math.isclose(got[feature].correlation, np.corrcoef(x, y)[0, 1], abs_tol=1e-9)
    some = [(math.log1p(r.budget), v) for r, v in zip(films, y) if r.budget is not None and r.budget > -1]
    assert got["budget"].films == len(some) and math.isclose(got["budget"].correlation, np.corrcoef(*zip(*some))[0, 1], abs_tol=1e-9)


@pytest.mark.parametrize("share", [1000, 3])
def test_full_features_hold_every_token(spark, odd, tmp_path, monkeypatch, share):
    monkeypatch.setattr(sparse, "COMMON_SHARE", share)  # with 3, most features count as rare
    table, names = full_vocabulary.write_full_features(spark, odd, str(tmp_path / "out"))
    names = [r.feature for r in names.orderBy("position").collect()]
    films = [(s, r.asDict()) for s in ("train", "test") for r in _films(spark, odd, f"film_{s}")]
    modes = {}
    for c in full_vocabulary.FILLED:
        counts = Counter(r[c] for _, r in films if r[c] is not None)
        modes[c] = min(counts, key=lambda v: (-counts[v], v.encode()))
    numbers = {c: [r[c] for _, r in films if r[c] is not None] for c in full_vocabulary.NUMBERS}
    got = {r.id: r for r in table.collect()}
    assert len(got) == len(films) and names == sorted(set(names), key=str.encode)
    seen = set()
    for split, r in films:
        filled = {c: r[c] if r[c] is not None else m for c, m in modes.items()}
        want = {c for c in full_vocabulary.PRESENT if r[c] is not None} | {f"original_language={filled['original_language']}"}
        want |= {f"status={r['status'] or 'null'}"} | {f"{c}={t}" for c, f in LIST_FIELDS.items() for t in _tokens(filled[c], f)}
        own = got[r["id"]]
        values = {names[p]: v for p, v in zip(own.positions, own["values"])}
        dates = {f for f in values if f.startswith(("year=", "month="))}
        for c, all_ in numbers.items():
            x = r[c] if r[c] is not None else sum(all_) / len(all_)
            assert math.isclose(values.pop(c, 0.0), (x - min(all_)) / (max(all_) - min(all_)), abs_tol=1e-9)
        assert set(values) - dates == want and len(dates) in (0, 2) and set(values.values()) == {1.0}
        assert own.split == split and own.n_features == len(names) and list(own.positions) == sorted(own.positions)
        seen |= set(values)
    assert set(names) - seen <= {*full_vocabulary.NUMBERS, *full_vocabulary.PRESENT, *(f"month={m}" for m in range(1, 13))}


def test_modes_of_long_cells(spark):
    long = "x" * 300
    rows = [(1, long + "b", "a"), (2, long + "a", "b"), (3, long + "c", None), (3, long + "c", None), (4, None, "b"), (5, long + "a", "a"), (6, long + "b", None)]
    df = spark.createDataFrame(rows, "id int, p string, q string")
    assert fit_modes(df, ["p", "q"], key="id") == {"p": long + "a", "q": "a"}
    short = df.unionByName(spark.createDataFrame([(i, "x" * 200, None) for i in (7, 8)], df.schema))
    assert fit_modes(short, ["p"], key="id") == {"p": "x" * 200}
    assert fit_modes(df.where(F.lit(False)), ["p"]) == {"p": None}
