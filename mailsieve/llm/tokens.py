"""Encode whole texts with a tokenizers vocabulary, one distinct word at a time.

Natural text repeats its words, so each worker encodes a word once and looks it up
afterwards.  A text is cut before every space that follows a non-space character.
No token of the supported byte-level vocabularies spans such a place, so the ids of
the parts, put together, are the ids of the whole text.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from mailsieve.workers import ship_by_value

WHITE_PAIR = re.compile(r"\s\s")
WORD_START = re.compile(r"(?<=\S)(?= )")
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
MARKS = r"!-&(-/:-@\[-`{-~"  # all but the apostrophe, which can belong to a word
#: Words of Latin letters, each with at most one run of marks after it, on lines of their own: the vocabularies' split
#: rules make each word, run and line end one piece.
PLAIN_WORDS = re.compile(rf"[{LETTERS}]+[{MARKS}]*(?:\n[{LETTERS}]+[{MARKS}]*)*")
#: The mark comes before the look behind it, so that the search only stops at marks.
MARK_AFTER_WORD = re.compile(rf"([,.])(?<=[{LETTERS}][,.]) ")
AS_IS = "\x01"
PIECES = re.compile(rf"[{LETTERS}]+|[{MARKS}]+|\n")
MAX_CACHED_WORDS = 1_000_000


def parts_of(ids: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The ids of ``rows`` one after the other; row r has the ids from ``starts[r]`` to ``starts[r + 1]``."""
    first = starts[rows]
    counts = starts[rows + 1] - first
    return ids[np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)]


def is_latin(text: str) -> bool:
    """Whether all code points are below 256, where small letters don't depend on their neighbours."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class WordEncoder(dict):
    """Ids of texts under one vocabulary file, with a bounded cache of the words seen.

    Maps a word to its row in the id arrays.  A key stands for the word after a space; a key that
    starts with a space or ``AS_IS`` stands for the rest of the key as it is.
    ``encode`` returns an unsigned 32-bit array for each text; None is encoded as an empty text.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core already
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.model = self.tokenizer.model  # for words that are already cut and spelled
        normalizer, spell = self.tokenizer.normalizer, ByteLevel(add_prefix_space=False, use_regex=False)
        self.lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.space = "" if self._whole(" a") == self._whole("a") else spell.pre_tokenize_str(" ")[0][0]
        letters = {chr(c): spell.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.spelling = str.maketrans(letters | {"\n": spell.pre_tokenize_str("\n")[0][0] if self.space else ""})
        self.new: list[str] = []
        self.piece_rows: dict[str, int] = {}  # rows of the pieces of words, whose ids are kept in the same way
        self.piece_ids = np.empty(0, np.uint32)
        self.piece_starts = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)
        self.starts = np.zeros(1, np.int64)
        self.uses = np.empty(0, np.int64)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget_rare(self) -> None:
        """Keep the half of the cache that was used most."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: MAX_CACHED_WORDS // 2])
        words = list(self)  # in the order of their rows
        counts = np.diff(self.starts)[kept]
        self.ids = parts_of(self.ids, self.starts, kept)
        self.starts = np.concatenate([[0], np.cumsum(counts)])
        self.uses = self.uses[kept]
        self.clear()
        self.update((words[k], row) for row, k in enumerate(kept.tolist()))

    def __missing__(self, key: str) -> int:
        self[key] = row = len(self)
        self.new.append(key)
        return row

    def _learn(self) -> None:
        """Encode the words met since the last call and add their ids, in the order of their rows."""
        collects = gc.isenabled()
        gc.disable()  # many small lists and no cycles: looking for garbage among the cached words takes longer than the work
        try:
            self._add_rows()
        finally:
            if collects:
                gc.enable()

    def _add_rows(self) -> None:
        words: list[str] = []  # spelled pieces of plain words
        counts = np.zeros(len(self.new), np.int64)
        plain, others = [], {}
        for k, key in enumerate(self.new):
            after_space = key[:1] not in (" ", AS_IS)
            word = key if after_space else key[1:]
            if PLAIN_WORDS.fullmatch(word):
                word = word.lower() if self.lowers else word
                pieces = [word] if word.isalpha() else PIECES.findall(word)
                if not word.isascii() or len(pieces) > 2:
                    pieces = [p for piece in pieces if (p := piece.translate(self.spelling))]
                if after_space:
                    pieces[0] = self.space + pieces[0]
                words += pieces
                plain += [k] * len(pieces)
            else:
                others[k] = self._whole(" " + word if after_space else word)
                counts[k] = len(others[k])
        ids, sizes = self._piece_ids(words)
        np.add.at(counts, np.array(plain, np.int64), sizes)
        starts = np.concatenate([[0], np.cumsum(counts)])
        flat = np.empty(starts[-1], np.uint32)
        keep = np.ones(len(flat), bool)
        for k, other in others.items():
            flat[starts[k] : starts[k + 1]] = other
            keep[starts[k] : starts[k + 1]] = False
        flat[keep] = ids
        self.starts = np.concatenate([self.starts, starts[1:] + self.starts[-1]])
        self.ids = np.concatenate([self.ids, flat])
        self.new = []

    def _piece_ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``pieces`` one after the other and how many each has; a repeated piece is encoded once."""
        if len(self.piece_rows) > MAX_CACHED_WORDS:
            self.piece_rows, self.piece_ids, self.piece_starts = {}, self.piece_ids[:0], self.piece_starts[:1]
        names = [piece for piece in dict.fromkeys(pieces) if piece not in self.piece_rows]
        found = [[token.id for token in self.model.tokenize(name)] for name in names]
        ids = np.fromiter(chain.from_iterable(found), np.uint32)
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        self.piece_rows.update(zip(names, range(len(self.piece_rows), len(self.piece_rows) + len(names)), strict=True))
        self.piece_ids = np.concatenate([self.piece_ids, ids])
        self.piece_starts = np.concatenate([self.piece_starts, ends + self.piece_starts[-1]])
        rows = np.fromiter(map(self.piece_rows.__getitem__, pieces), np.int64, len(pieces))
        return parts_of(self.piece_ids, self.piece_starts, rows), self.piece_starts[rows + 1] - self.piece_starts[rows]

    def _rows(self, text: str) -> np.ndarray:
        if self.lowers and is_latin(text):
            text = text.lower()  # as the vocabulary does, but before words are looked up
        if AS_IS in text:
            parts = [" " + part for part in WORD_START.split(text)]
        elif WHITE_PAIR.search(text):
            parts = [p[1:] if p[:1] == " " and p.count(" ") == 1 else " " + p for p in WORD_START.split(text)]
        else:
            # A comma or full stop is a part of its own, so that the word before it is found again without it.
            parts = MARK_AFTER_WORD.sub(rf" {AS_IS}\1 ", text).split(" ")
            parts[0] = " " + parts[0]
        return np.fromiter(map(self.__getitem__, parts), np.int64, len(parts))

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text in turn, learnt for about a million characters at a time."""
        held: list[np.ndarray | None] = []
        size = 0
        for text in texts:
            held.append(self._rows(text) if text else None)
            size += len(text or "")
            if size > 1_000_000:
                yield from self._emit(held)
                held, size = [], 0
        yield from self._emit(held)

    def _emit(self, held: list[np.ndarray | None]) -> Iterator[np.ndarray]:
        self._learn()
        used = [rows for rows in held if rows is not None]
        self.uses = np.bincount(np.concatenate(used), minlength=len(self)) + np.pad(self.uses, (0, len(self) - len(self.uses))) if used else self.uses
        for rows in held:
            yield np.empty(0, np.uint32) if rows is None else parts_of(self.ids, self.starts, rows)
        if len(self) > MAX_CACHED_WORDS:
            self._forget_rare()


def vocabulary_file(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this Python worker for a vocabulary file, kept between tasks."""
    if vocabulary not in _ENCODERS:
        _ENCODERS[vocabulary] = WordEncoder(vocabulary)
    return _ENCODERS[vocabulary]


ship_by_value(__name__)
