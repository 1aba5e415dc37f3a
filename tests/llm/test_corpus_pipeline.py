from collections import defaultdict

import numpy as np

import corpus_pipeline
from tests.llm.corpus_rows import documents

WORDS = {"en": "the house with three green doors stands near that old river where people wash their clothes", "de": "das haus mit drei grünen türen steht nahe dem alten fluss wo leute ihre kleider waschen"}


def test_pipeline_keeps_clean_documents_whole_and_one_of_each_group_of_copies(spark, tmp_path):
    rng = np.random.default_rng(11)
    rows = [(k, " ".join(rng.choice(WORDS[lang].split(), 60)), lang, "a") for k, lang in enumerate(["en", "de"] * 30)]
    copy, near = (100, *rows[3][1:]), (101, rows[8][1] + " again", "en", "a")
    rows += [copy, near, (102, None, "en", "a"), (103, "12 + 34", "en", "a"), (104, "", "de", "a")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = defaultdict(list)
    filled = defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces[r.doc_id].append((r.start, r.length, r.doc_tokens))
        filled[r.sequence_id].append((r.offset, r.length))
    # The exact copy with the largest number stays, and the near copy with the smallest.  Texts without a letter go.
    assert set(pieces) == set(range(60)) - {3} | {100}
    for parts in [*([p[:2] for p in sorted(x)] for x in pieces.values()), *map(sorted, filled.values())]:
        assert [at for at, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]]
    assert all(sum(n for _, n, _ in x) == x[0][2] for x in pieces.values())
    assert all(sum(n for _, n in x) <= 2048 for x in filled.values())
