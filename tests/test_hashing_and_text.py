import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailsieve.functions.hashing import hash_token_lists, murmur3_32
from mailsieve.functions.labels import encode_label
from mailsieve.functions.text import lowercase_tokens, tokenize
from mailsieve.operators.features import featurize
from reference_impls import murmur3_32 as murmur_ref

GOLDEN_HASHES = {
    "foo": (-156908512, 224, -1),
    "hello": (613153351, 71, 1),
    "free": (1363043438, 110, 1),
    "money": (-729929402, 186, -1),
    "offer": (1401524087, 119, 1),
    "café": (605818632, 8, 1),
}


def test_murmur_goldens():
    terms = list(GOLDEN_HASHES)
    hashes = murmur3_32(pa.array(terms))
    for term, h in zip(terms, hashes):
        expected, bucket, sign = GOLDEN_HASHES[term]
        assert int(h) == expected
        assert abs(int(h)) % 256 == bucket
        assert (1 if h >= 0 else -1) == sign


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=300), min_size=1, max_size=40))
def test_murmur_matches_textbook_version(words):
    got = murmur3_32(pa.array(words))
    assert [int(x) for x in got] == [murmur_ref(w.encode("utf-8")) for w in words]


def test_hash_vector_golden_and_norms():
    vectors = hash_token_lists(pa.array([["free", "money", "offer"], [], None, ["a", "t"], ["x" * 600, "yy"]])).to_pylist()
    first = {e["idx"]: e["val"] for e in vectors[0]}
    assert first == pytest.approx({110: 3 ** -0.5, 119: 3 ** -0.5, 186: -(3 ** -0.5)})
    assert vectors[1] == [] and vectors[2] == [] and vectors[3] == []
    norm = sum(e["val"] ** 2 for e in vectors[4])
    assert norm == pytest.approx(1.0)


def test_tokenize_edge_cases(spark):
    rows = [
        (1, "Re: café_1 don't $5.00 x²"),
        (2, None),
        (3, ""),
        (4, "!!! ..."),
        (5, "e\u0301te \uff46\uff55\uff4c\uff4c zero\u200bwidth"),
        (6, "\u0130STANBUL \u039f\u0394\u039f\u03a3"),
    ]
    df = spark.createDataFrame(rows, "id int, text string")
    out = {r.id: (r.t, r.l) for r in df.select("id", tokenize(F.col("text")).alias("t"), lowercase_tokens(F.col("text")).alias("l")).collect()}
    assert out[1][0] == ["Re", "café_1", "don", "t", "5", "00", "x²"]
    assert out[2][0] == [] and out[3][0] == [] and out[4][0] == []
    assert out[5][0] == ["e", "te", "\uff46\uff55\uff4c\uff4c", "zero", "width"]
    assert out[6][1] == ["i\u0307stanbul", "\u03bf\u03b4\u03bf\u03c2"]
    assert out[6][1][1][-1] == "\u03c2"


def test_label_encoding(spark):
    raw = ["spam", "Spam", "HAM", "1", "0", " spam ", "\tham\n", "other", "sp am", "2", "", None, "spam/ham", "unknown"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r.label for r in df.select(encode_label(F.col("raw")).alias("label")).collect()]
    assert got == [1, 1, 0, 1, 0, 1, 0, None, None, None, None, None, None, None]


def test_featurize_matches_reference(spark, sf001):
    from reference_impls import hashed_vector, tokens

    mail = spark.read.parquet(f"{sf001}/mail_messages.parquet").select("msg_id", "subject", "message")
    got = {r.msg_id: r.features for r in featurize(mail, "message").select("msg_id", "features").collect()}
    for r in mail.collect():
        expected = hashed_vector([t.lower() for t in tokens(r.message)])
        dense = np.zeros(256)
        for f in got[r.msg_id]:
            dense[f.idx] = f.val
        assert np.allclose(dense, expected, atol=1e-12), r.msg_id
