import random
import re
from collections import Counter

from reelframe.llm import quality_rules as rules


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measurements_equal_a_direct_count(spark):
    rnd = random.Random(2)
    texts = [None, "", " \t\n", "one", "a b c d e", "a b c d e a b c d e", "a a a a a a", "a\x0bb\x0cc\r\nd e", "x\n \nx\nx \n\nx", "é😀 #<>| é",
             "a b c d e f " * 4000]
    texts += [" ".join(rnd.choices("abcd", k=rnd.randrange(60))) + rnd.choice(["", "\n", "  "]) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(None, "a b", 5)], "doc_id long, text string, n_words long")
    for r in rules.ledger(docs).where("doc_id is not null").collect():
        want = _expected(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert bool(r.failures & 1) == (want[0] < 10) and bool(r.failures & 2) == (100 * want[4] > 20 * want[0])


def test_ablation_counts_sole_rejections(spark):
    few, symbols = rules.mask("few_words"), rules.mask("symbols")
    rows = [(i, b) for i, b in enumerate([0, few, few, few | symbols, symbols])]
    got = {r.rule: (r.failing, r.rejected_alone) for r in rules.ablations(spark.createDataFrame(rows, "doc_id long, failures long"), "v1").collect()}
    assert got["few_words"] == (3, 2) and got["symbols"] == (2, 1) and got["capitals"] == (0, 0)


def test_no_documents(spark):
    assert rules.ledger(spark.createDataFrame([], "doc_id long, text string")).collect() == []
