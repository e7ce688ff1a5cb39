"""Token ids of whole Arrow text columns, for vocabularies whose words end at blanks."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from .words import BLANK, text_bytes

#: Bytes of text coded at once. Each distinct unit among them is looked up once.
CODED_BYTES = 8 << 20

#: Distinct units that a worker remembers, at about 40 bytes each.
KNOWN_UNITS = 1_000_000

#: Words of letters that no normalisation changes but for their case, and no pattern splits. A capital
#: I with a dot is missing: its lower case has two characters.
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")

#: A sign that texts hardly ever hold.
_MARK = "\x01"


def _unit_cuts() -> tuple[np.ndarray, np.ndarray]:
    """The kind of each byte, and between which kinds a text may be cut without changing its tokens.

    Words are split into runs of letters, single digits and runs of other signs, but an apostrophe
    may belong to the letters after it. Bytes of characters beyond ASCII stay with their neighbours,
    unless these are blanks.
    """
    blank, digit, letter, apostrophe, sign, beyond = range(6)
    kind = np.full(256, sign, np.uint8)
    kind[128:], kind[ord("'")], kind[BLANK] = beyond, apostrophe, blank
    kind[48:58], kind[65:91], kind[97:123] = digit, letter, letter
    cut = np.zeros((6, 6), bool)
    cut[digit, :beyond] = cut[:beyond, digit] = cut[blank] = cut[:, blank] = True
    cut[letter, apostrophe] = cut[letter, sign] = cut[sign, letter] = True
    cut[blank, blank] = False
    return kind, cut.ravel()


def _byte_signs() -> dict[int, str]:
    """The sign that stands for each byte in a byte-level vocabulary: itself if it prints, else one beyond 255."""
    prints = [33 <= b <= 126 or 161 <= b <= 172 or b >= 174 for b in range(256)]
    hidden = [b for b in range(256) if not prints[b]]
    return {b: chr(256 + i) for i, b in enumerate(hidden) if b != ord(" ")}


class WordTokenizer:
    """Codes texts by a vocabulary file of the tokenizers library, without special tokens.

    The file must split words at blanks, and further into letters, single digits and other signs.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.plain, self.signs = Tokenizer(self.tokenizer.model), _byte_signs()
        self.plain.pre_tokenizer = WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.ends_sentence = np.zeros(len(self.ends_word), bool)
        self.ends_sentence[[i for token, i in vocabulary.items() if set(token.removesuffix("</w>")) & set(".!?")]] = True
        (self.mark,) = self._ids(self.tokenizer, _MARK)
        self.kind, self.cut = _unit_cuts()
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.starts = pa.array([], pa.large_binary()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def code(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids (uint32) of all texts in order, and where each text starts among them, with the end."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        kind = self.kind[data]
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = self.cut[kind[:-1] * np.uint8(6) + kind[1:]]
        edge[offsets] = True
        edges = np.flatnonzero(edge)
        buffers = [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
        units = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers).dictionary_encode()
        row = self._find(units.dictionary)
        begin = self.starts[row]
        unit = units.indices.to_numpy()
        count = (self.starts[row + 1] - begin)[unit]
        ends = np.concatenate([[0], np.cumsum(count)])
        at = np.repeat(begin[unit] - ends[:-1], count) + np.arange(ends[-1])
        return self.ids[at], ends[np.searchsorted(edges, offsets)]

    def _find(self, units: pa.Array) -> np.ndarray:
        """The rows of distinct units among the known ones; new ones are coded and remembered."""
        if len(self.known) > KNOWN_UNITS:
            self._forget()
        row = pc.index_in(units, value_set=self.known)
        new = units.filter(row.is_null())
        ids, starts = self._code_units([unit.decode() for unit in new.to_pylist()])
        row = row.fill_null(-1).to_numpy().astype(np.int64)
        row[row < 0] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, new])
        self.starts = np.concatenate([self.starts, starts[1:] + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])
        return row

    def _code_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units in order, and where each unit starts among them, with the end."""
        plain = np.array([bool(_PLAIN.fullmatch(unit)) for unit in units], bool)
        coded, begin, end, at = [np.zeros(0, np.uint32)], np.zeros(len(units), np.int64), np.zeros(len(units), np.int64), 0
        for rows, size, code in (
            (np.flatnonzero(plain), 500, self._code_plain),
            (np.flatnonzero(~plain), 50, self._code_other),
        ):
            for i in range(0, len(rows), size):
                some = rows[i : i + size]
                ids, first, last = code([units[j] for j in some])
                begin[some], end[some] = first + at, last + at
                coded.append(ids)
                at += len(ids)
        starts = np.concatenate([[0], np.cumsum(end - begin)])
        return np.concatenate(coded)[np.repeat(begin - starts[:-1], end - begin) + np.arange(starts[-1])], starts

    def _code_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of words in one text; the last of each word says that it ends there."""
        text = " ".join(words).lower().encode().decode("latin-1").translate(self.signs)
        ids = self._ids(self.plain, text)
        last = np.flatnonzero(self.ends_word[ids]) + 1
        return ids, np.concatenate([[0], last[:-1]]), last

    def _code_other(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of any units in one text, each followed by a sign that tells where its ids end."""
        if any(_MARK in unit for unit in units):
            ids = [self._ids(self.tokenizer, unit) for unit in units]
            last = np.cumsum([len(x) for x in ids])
            return np.concatenate(ids), np.concatenate([[0], last[:-1]]), last
        ids = self._ids(self.tokenizer, f" {_MARK} ".join([*units, ""]))
        last = np.flatnonzero(ids == self.mark)
        return ids, np.concatenate([[0], last[:-1] + 1]), last

    @staticmethod
    def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, read once by each worker."""
    return WordTokenizer(path)
