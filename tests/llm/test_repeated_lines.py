import random
from collections import Counter

import pytest

from mailsieve.llm.repeated_lines import drop_repeated_lines
from tests.llm.corpus_rows import documents, empty


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def plain_drop(rows, min_docs, keep_first):
    holders = Counter(k for _, text in rows for k in {key(line) for line in (text or "").split("\n")} if k)
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        lines, left = (text or "").split("\n"), []
        for line in lines:
            repeated = holders[key(line)] >= min_docs
            if not repeated or keep_first and key(line) not in seen:
                left.append(line)
            if repeated:
                seen.add(key(line))
        out.append((doc_id, "\n".join(left), len(lines), len(lines) - len(left)))
    return out


@pytest.mark.parametrize(("min_docs", "keep_first"), [(2, False), (3, True), (10, False)])
def test_dropped_lines_match_plain_counting(spark, min_docs, keep_first):
    rng = random.Random(min_docs)
    lines = [f"Line {k} É" for k in range(40)] + ["", " ", "\t", " ", "one\rline"]
    rows = [(k, "\n".join(rng.choice(["", " ", "\t"]) + rng.choice([line, line.upper()]) for line in rng.choices(lines, k=rng.randrange(6)))) for k in range(60)]
    rows += [(60 + k, "\n".join(f"only {k} {j}" for j in range(300))) for k in range(20)] + [(90, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = drop_repeated_lines(docs, min_docs, keep_first).collect()
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found) == plain_drop(rows, min_docs, keep_first)


def test_odd_rows(spark):
    docs = documents(spark, [(1, "Same\nown", "en", "a"), (1, "Same\nown", "en", "a"), (None, "same \n" * 40_000, "en", None), (2, None, None, None)])
    found = sorted((r.doc_id or 0, r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs, 3).collect())
    assert found == [(0, "", 40_001, 40_000), (1, "own", 2, 1), (1, "own", 2, 1), (2, "", 1, 0)]
    assert drop_repeated_lines(empty(spark)).count() == 0
    with pytest.raises(ValueError):
        drop_repeated_lines(docs, 1)
