import random
from collections import Counter

import pytest

from mailsieve.llm import spelling
from mailsieve.llm.spelling import spelling_variants, text_words
from tests.llm.corpus_rows import documents, empty


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(words, min_chars, min_count):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= min_chars and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items())


@pytest.mark.parametrize("block", [3, 512])
def test_variants_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng, words = random.Random(block), [None, "", "aaaa", "é", "aaaaa" * 90, "aaaaa" * 90 + "b"]
    for _ in range(250):
        word = "".join(rng.choice("abé\U0001f600") for _ in range(rng.choice([1, 2, 4, 5, 6, 7, 9])))
        words += [word] * rng.choice([1, 2, 3, 5, 8, 40])
    found = spelling_variants(spark.createDataFrame([(w, 1, 2) for w in words], "word string, n int, form int"), min_chars=2, min_count=1)
    want = plain_variants(words, 2, 1)
    assert sorted(map(tuple, found.collect())) == want
    assert any(row[1] and row[1] != row[2] for row in want)  # a chain of forms


def test_words_of_texts(spark):
    docs = documents(spark, [(1, "Straße ÉTÉ x2y\nDon't", "de", "a"), (2, None, None, None), (3, "", "en", "a"), (3, "z" * 50_000, "en", "a")])
    assert sorted((r.doc_id, r.word) for r in text_words(docs).collect()) == [
        (1, "don"), (1, "straße"), (1, "t"), (1, "x"), (1, "y"), (1, "ÉtÉ"), (3, "z" * 50_000)
    ]
    assert spelling_variants(text_words(docs), min_count=1).count() == 2
    assert spelling_variants(text_words(empty(spark))).count() == 0
