import random
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parents[2]))

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rnd = random.Random(1)
    text = lambda: " ".join("".join(rnd.choices(["tion", "re", "the", "on", "a"], k=3)) for _ in range(80))
    good = [text() for _ in range(300)]
    # The credential is made up for the test.
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(good)]
    rows += [(1000 + i, "#%& " * 60 + t, "en", "s0", 0) for i, t in enumerate(good[:100])]
    rows += [(2000, good[0], "en", "s1", 0), (2001, good[1] + " token=abcdef0123456789", None, "s2", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    # Columns that share their names with those the stages work with pass through.
    docs = docs.selectExpr("*", "-doc_id AS quality_score", "-doc_id AS copies", "-doc_id AS Copies_")
    labels = spark.createDataFrame([(r[0], int(r[0] < 1000)) for r in rows if r[0] < 2000], "doc_id long, quality int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        out.write.parquet(f"{tmp_path}/{name}")
        if name != "tokens":
            assert out.columns == docs.columns
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = [r.doc_id for r in docs.collect()]
        if name != "tokens":
            assert docs.where("quality_score <> -doc_id OR copies <> -doc_id OR Copies_ <> -doc_id").isEmpty()
    assert set(kept["quality"]) == {*range(300), 2000, 2001}
    assert sorted(kept["near_duplicates"]) == list(range(300))
    assert len(kept["secrets"]) == 300 and set(kept["mix"]) <= set(range(300))
    assert len(kept["mix"]) == len(kept["tokens"])
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(kept["tokens"])
