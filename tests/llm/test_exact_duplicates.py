import hashlib
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from reelframe.llm import exact_duplicates
from reelframe.llm.fuse_filter import FuseFilter

TEXTS = ["same text", "same  text", "sametext\n", "other", None, "", " \t\n\v\f\r", "é x", "éx", "é x", "OTHER", "long " * 5000, "long" * 5000, "b", "aa", "c", "b ", "aa"]


def _expected(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    out = []
    for text, own in groups.items():
        keep = min(own)[1]
        out += [(i, keep, len(own), i == keep, hashlib.sha256(text.encode()).hexdigest()) for _, i in own]
    return sorted(out)


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string").repartition(3)


def test_groups_equal_plain_python(spark):
    rows = [*enumerate(TEXTS), *((100 + i, TEXTS[0]) for i in range(50))]
    early, late = [r for r in rows if r[0] % 3], [r for r in rows if not r[0] % 3]
    # With few digests, different texts must be told apart by their bytes.
    for digest in (F.xxhash64, lambda text: F.length(text).cast("long") % 3):
        assert sorted(map(tuple, exact_duplicates.equal_texts(_docs(spark, rows), digest=digest).collect())) == _expected(rows)
        snapshot = exact_duplicates.take_snapshot(_docs(spark, early), digest)
        assert sorted(map(tuple, exact_duplicates.equal_texts(_docs(spark, late), snapshot, digest).collect())) == _expected(rows)


def test_saved_snapshot(spark, tmp_path):
    early, late = _docs(spark, [(0, "a b"), (1, "c")]), _docs(spark, [(2, "ab"), (3, "c  ")])
    exact_duplicates.save_snapshot(exact_duplicates.take_snapshot(early), str(tmp_path))
    got = exact_duplicates.equal_texts(late, exact_duplicates.open_snapshot(early, str(tmp_path))).collect()
    assert {r.doc_id: r.keep_id for r in got} == {0: 0, 2: 0, 1: 3, 3: 3}


def test_real_documents(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, exact_duplicates.document_copies(spark, sf01).collect())) == _expected(rows)


def test_no_documents(spark):
    none, some = _docs(spark, []), _docs(spark, [(1, "a")])
    assert exact_duplicates.equal_texts(none, exact_duplicates.take_snapshot(none)).collect() == []
    assert exact_duplicates.equal_texts(some, exact_duplicates.take_snapshot(none)).count() == 1
    assert exact_duplicates.equal_texts(none, exact_duplicates.take_snapshot(some)).count() == 1


def test_filter_holds_its_keys():
    rng = np.random.default_rng(5)
    for n in (0, 1, 2, 30, 5000):
        keys = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        others = rng.integers(0, 2**63, 20_000).astype(np.uint64)
        f = FuseFilter.of(keys)
        assert f.may_hold(keys).all() and f.may_hold(others).mean() < 0.01
