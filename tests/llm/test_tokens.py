import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from mailsieve.llm.packing import SEQUENCE_TOKENS, first_fit_decreasing, pack_documents
from mailsieve.llm.token_files import from_planes, to_planes, token_checksums, write_token_blocks
from mailsieve.llm.tokens import WordEncoder, vocabulary_file
from tests.llm.corpus_rows import documents, empty

TEXTS = ["a  b", " \n b x\n  c", "  lead", "trail  ", "a\tb c", "l'eau d' x", "Á x", "3 4 55", "don't 't", "Ab,\nçd. é", "a?!\nb", "x$$$ y", "<|endoftext|> a", "a <|endoftext|> b", "End.<|endoftext|>The, end", "Ünd, so. Weiter!, x", "ΟΔΟΣ, Σ. İ", "\x01, a, \x01b", "日本 語"]


def plain_ids(name, text):
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    return (tokenizer.encode(text, add_special_tokens=False).ids if text else []) + [1]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_give_the_ids_of_the_whole_text(name):
    encoder = WordEncoder(vocabulary_file(name))
    for _ in range(2):  # learnt, then looked up
        assert [ids.tolist() + [1] for ids in encoder.encode(TEXTS)] == [plain_ids(name, t) for t in TEXTS]


@pytest.mark.parametrize("unit", ["byte", "bit"])
def test_planes_round_trip(unit):
    for n in (1, 7, 1000):
        ids = np.random.default_rng(n).integers(0, 1 << 32, n, np.uint32)
        assert (from_planes(to_planes(ids, unit), n, unit) == ids).all()


@pytest.mark.parametrize("unit", ["byte", "bit"])
def test_stored_ids_are_read_back_in_order(spark, tmp_path, unit):
    docs, name = documents(spark), "word_bpe_49k.json"
    write_token_blocks(docs, str(tmp_path / "ids"), vocabulary_file(name), block_ids=100, unit=unit)
    found = sorted(token_checksums(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    digest = lambda text: zlib.crc32(np.array(plain_ids(name, text), "<u4").tobytes())
    assert sorted(r.ids_crc32 for r in found) == sorted(digest(r.text) for r in docs.collect())


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    sizes = np.array([6, 5, 5, 4, 3, 2, 2, 1])
    bins, offsets = first_fit_decreasing(sizes, 10)
    assert bins.tolist() == [0, 1, 1, 0, 2, 2, 2, 2] and offsets.tolist() == [0, 0, 5, 6, 0, 3, 5, 7]


def test_every_id_lies_in_one_packed_piece(spark):
    docs, name = documents(spark), "byte_bpe_50k.json"
    pieces = pack_documents(docs, vocabulary_file(name), group_docs=3).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id].append(p)
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist()
        assert sum(n for _, n in parts) <= SEQUENCE_TOKENS
    long = b"".join(p.ids for p in sorted(texts[8], key=lambda p: p.start))
    assert np.frombuffer(long, "<u4").tolist() == plain_ids(name, "long " * 30000)
    assert sum(p.length for p in pieces) == sum(len(plain_ids(name, r.text)) for r in docs.collect())


def test_empty_tables_give_nothing(spark, tmp_path):
    assert pack_documents(empty(spark), vocabulary_file("byte_bpe_50k.json")).count() == 0
    write_token_blocks(empty(spark), str(tmp_path / "none"), vocabulary_file("byte_bpe_50k.json"))
    assert token_checksums(spark, str(tmp_path / "none")).count() == 0
