import hashlib
import os
from bisect import bisect_left
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from reelframe.llm import token_alignment

# Made-up texts around white space, marks, shared characters and special strings.
TEXTS = ["", " ", "  two  blanks ", "It's a test, isn't it?", "x.,y ... 'll.", "é😀 日本語 naïve", "a \n\n b 　c　", "\n\nline\n line\t\ttab \r\n",
         "marks!!?.;: end.", "a▁b", "some a▁b inside, of a text", "<|endoftext|> <s> </s>", "x" * 300 + " " + "-" * 500, "word " * 50, "12,345.67 e.g. U.S.A.",
         "\x1c \x1f b\x00c", "the end\n", "the end", "ﬁ ½ ™ Å", "Ａ   b\u0085 c"]


@pytest.fixture(scope="module")
def both():
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_LEVEL_FILE))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_FILE))


def _plain(both, text):
    """Groups of one text, from both tokenizers run over the whole text."""
    a, b = both
    if not text:
        return []
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in plain)}
    tokens = [[(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
              [(i, bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]]
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in tokens):
        return []
    ends = []
    for side in tokens:
        at, own = 0, []
        for i, t in side:
            at += len(t)
            own.append((at, i))
        ends.append(own)
    cuts = sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]})
    groups = [([], []) for _ in cuts]
    for side, own in enumerate(ends):
        for e, i in own:
            groups[bisect_left(cuts, e)][side].append(i)
    return groups


def _expected(both, texts):
    groups = [_plain(both, t) for t in texts]
    links = [Counter((a, b) for one, two in g for a in one for b in two) for g in groups]
    held = Counter(link for own in links for link in own)
    best = {}
    for (a, _), n in held.items():
        best[a] = max(best.get(a, 0), n)
    for g, own in zip(groups, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        yield (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(own.values()),
               sum(n for x, n in own.items() if held[x] == best[x[0]]), sum(n * held[x] for x, n in own.items()),
               hashlib.sha256(text.encode()).hexdigest() if g else "")


def test_groups_and_counts_equal_whole_text_tokens(spark, both):
    texts = [*TEXTS, None, TEXTS[3], TEXTS[8]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align(docs.repartition(3)).collect()}
    for i, want in enumerate(_expected(both, [t or "" for t in texts])):
        assert got[i] == want, repr(texts[i])


def test_real_documents(spark, both, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    rows = docs.orderBy("doc_id").collect()
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.document_alignment(spark, sf01).collect()}
    want = dict(zip([r.doc_id for r in rows], _expected(both, [r.text or "" for r in rows])))
    assert got == want


def test_forgetting_changes_nothing(both, monkeypatch):
    import pyarrow as pa

    folder = os.environ["TOKENIZER_DIR"]
    files = [open(os.path.join(folder, f), "rb").read() for f in (token_alignment.BYTE_LEVEL_FILE, token_alignment.PIECE_FILE)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(TEXTS))), "text": TEXTS})
    rows = []
    for remembered, chunks in ((10**6, 10**6), (3, 4)):
        monkeypatch.setattr(token_alignment, "REMEMBERED", remembered)
        monkeypatch.setattr(token_alignment, "PIECE_CHUNKS", chunks)
        block = token_alignment._Block(token_alignment.Aligner(*files), 0)
        block.add(batch)
        block.add(batch)
        rows.append(block.row().to_pylist())
    assert rows[0] == rows[1]


def test_stored_rows_stay_small(both):
    import pyarrow as pa

    folder = os.environ["TOKENIZER_DIR"]
    files = [open(os.path.join(folder, f), "rb").read() for f in (token_alignment.BYTE_LEVEL_FILE, token_alignment.PIECE_FILE)]
    block = token_alignment._Block(token_alignment.Aligner(*files), 0)
    for _ in range(20):
        block.add(pa.RecordBatch.from_pydict({"doc_id": list(range(len(TEXTS))), "text": TEXTS}))
    rows = block.row().to_pylist()
    links = [link for r in rows for link in r["links"]]
    assert len(rows) == 20 * len(TEXTS)
    assert max(len(r["links"]) for r in rows) <= len(links) / len(rows) + 1
    assert [r["first"] for r in rows] == [sum(len(r["links"]) for r in rows[:i]) for i in range(len(rows))]
    assert links == sorted(set(links))


def test_no_documents(spark):
    assert token_alignment.align(spark.createDataFrame([], "doc_id long, text string")).collect() == []
