import ast
import math
import re
from collections import defaultdict
from datetime import date

import pytest

from reelframe.plans.track_record import CREDITS, track_records


def _date(text):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{2})", text or "")
    try:
        return m and date(int(m[3]) + (2000 if int(m[3]) <= 19 else 1900), int(m[1]), int(m[2]))
    except ValueError:
        return None


def _tokens(cell):
    try:
        return {r["name"] for r in ast.literal_eval(cell or "[]")}
    except (ValueError, SyntaxError):
        return set()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_track_records_match_a_direct_count(spark, folder, request):
    folder = request.getfixturevalue(folder)
    films = {}
    for split in ("train", "test"):
        for r in spark.read.parquet(f"{folder}/film_{split}.parquet").collect():
            films[r.id] = (_date(r.release_date), r.revenue if split == "train" else None, {c: _tokens(r[c]) for c in CREDITS})
    past = defaultdict(list)
    for day, revenue, credits in films.values():
        if day and revenue is not None:
            for c in CREDITS:
                for t in credits[c]:
                    past[c, t].append((day, math.log1p(revenue)))
    found = {(r.id, r.column_name): r for r in track_records(spark, folder).collect()}
    assert found.keys() == {(i, c) for i in films for c in CREDITS}
    for (i, c), r in found.items():
        day, _, credits = films[i]
        known = [[y for d, y in past[c, t] if d < day] for t in credits[c]] if day else []
        means = [sum(ys) / len(ys) for ys in known if ys]
        assert r.known_tokens == len(means)
        assert r.past_mean == (pytest.approx(sum(means) / len(means)) if means else None)
