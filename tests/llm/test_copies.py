import random
import re

import pytest

from mailsieve.llm import near_copies
from mailsieve.llm.components import connected_components
from mailsieve.llm.exact_copies import cut_points, drop_copies, exact_copies
from mailsieve.llm.near_copies import drop_near_copies, near_copy_groups
from tests.llm.corpus_rows import documents, empty


def test_chunks_follow_the_content():
    text = random.Random(1).randbytes(60_000)
    ends = cut_points(memoryview(text)).tolist()
    moved = cut_points(memoryview(b"something before" + text)).tolist()
    assert ends[-1] == len(text) and len(ends) > 5 and {e + 16 for e in ends} <= set(moved)


def test_exact_copies_match_a_plain_grouping(spark):
    docs = documents(spark)
    groups = {}
    for r in docs.collect():
        groups.setdefault(r.text or "", []).append(-1 if r.doc_id is None else r.doc_id)
    found = exact_copies(docs).collect()
    assert sorted((r.doc_id or -1, r.keep_id or -1, r.group_size) for r in found) == sorted((i, max(g), len(g)) for g in groups.values() for i in g)
    assert sum(r.kept for r in found) == len(groups)
    left = drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_copies(empty(spark)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(k * 7 % 101, (k + 1) * 7 % 101) for k in range(50)] + [(200, 200 + k) for k in range(1, 30)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({roots[k * 7 % 101] for k in range(51)}) == 1 and len({roots[200 + k] for k in range(30)}) == 1 and len(set(roots.values())) == 2


def plain_groups(rows, words, percent):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    return sorted((i, len(sets[k]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[k])) for k, (i, _) in enumerate(rows))


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 1024), (5, 80, 4), (2, 60, 8)])
def test_near_copies_match_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(near_copies, "BLOCK_SETS", block)
    rng, rows = random.Random(words), [(1, None), (2, ""), (3, " \t"), (4, "Two words"), (5, "two WORDS"), (6, "two wordz")]
    for family in range(8):  # chains of texts, each a little further from the first
        text = [f"w{rng.randrange(60)}" for _ in range(rng.choice([4, 9, 30, 120, 400]))]
        for _ in range(12):
            text = list(text)
            for _ in range(rng.randrange(1 + len(text) // 60 + 1)):
                text[rng.randrange(len(text))] = f"x{rng.randrange(1000)}"
            rows.append((100 * (family + 1) + len(rows), " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_copy_groups(docs, words, percent).collect()
    want = plain_groups(rows, words, percent)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == want
    assert drop_near_copies(docs, words, percent).count() == len({c for _, _, c in want})


def test_near_copies_of_odd_rows(spark):
    docs = documents(spark)
    groups = {r.doc_id: r.component_id for r in near_copy_groups(docs).collect()}
    assert groups[2] == groups[3] == 1 and groups[4] == 4 and groups[10] == 9 and groups[None] is None
    assert drop_near_copies(docs).columns == docs.columns
    assert near_copy_groups(empty(spark)).count() == 0
