import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reelframe.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = ["", " ", "it's  we'll\n\n 'd've 'tore '' 's's", "a'll'llb  \t x y　 z ", "12 345abc 6,7!! ?x", "日本語 ünï 😀😀 é",
         "\r\n\r\n", "'", "x'", "don't 'RE'", "a " * 3000 + "'s", " 'm \x1c\x1f"]


@pytest.fixture(scope="module")
def file() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def expected(file):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file.splitlines())}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def test_ids_equal_those_of_the_pattern(file, expected):
    vocabulary = byte_pairs.Vocabulary(file)
    ids, first = vocabulary.encode(pa.array(TEXTS + [None]))
    for text, a, b in zip(TEXTS + [""], first, first[1:]):
        assert ids[a:b].tolist() == expected(text), text


def test_any_text_is_cut_as_by_the_pattern(file, expected):
    vocabulary = byte_pairs.Vocabulary(file)
    # Made-up texts around the characters that decide where pieces start.
    part = st.text(st.sampled_from("'strevmld  \n\t aZ1é!?日"), max_size=12)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(part, max_size=5))
    def check(texts):
        ids, first = vocabulary.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [expected(t) for t in texts]
        assert vocabulary.decode(ids).tobytes() == "".join(texts).encode()

    check()


def test_documents_round_trip(spark, expected):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (3, TEXTS[3], "x"), (99, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    encoded = byte_pairs.encode(docs)
    want = sorted((-1 if i is None else i, t or "") for i, t, _ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in byte_pairs.decode(encoded).collect()) == want
    for r in encoded.where("doc_id = 5").collect():
        text = TEXTS[5].encode()
        cuts = [*r.token_starts, len(text)]
        assert [text[a:b] for a, b in zip(cuts, cuts[1:])] == _tokens(r.token_ids)
    for r in byte_pairs.round_trip_digests(encoded).where("doc_id is not null and doc_id < 50").collect():
        ids = expected(TEXTS[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(TEXTS[r.doc_id].encode()).hexdigest()


def _tokens(ids):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE), "rb") as f:
        vocabulary = byte_pairs.Vocabulary(f.read())
    return [vocabulary.decode(np.array([i])).tobytes() for i in ids]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.round_trip_digests(byte_pairs.encode(docs)).collect() == []
