"""Tokenizing large batches of text by encoding every distinct piece of it once.

A text is cut into pieces where white space follows something else. The pre-tokenizers
of the usual byte-pair vocabularies always end a token there, so the ids of a text are
the ids of its pieces in a row. Pieces are told apart by a 64-bit rolling hash; each is
encoded by the tokenizers library the first time a task's process meets it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
from tokenizers import Tokenizer

from driftload.llm.arrays import _VALUES, WHITE, Texts, span_hashes

# Pieces that a process remembers, at about 50 bytes each. Beyond it, it starts anew.
REMEMBERED = 2_000_000
# Pieces that travel to the tokenizers library as one text.
JOINED = 100
_BLANKS = frozenset("\t\n\v\f\r ")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer, read on the driver and sent to the executors with the task."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def cuts_of(texts: Texts) -> np.ndarray:
    """Starts of all pieces: where a text starts, and where white space follows anything else.

    After white space beyond ASCII there is no cut, as the two may form one token.
    Three-byte characters that start like such white space count as it.
    """
    data = texts.data
    cut = WHITE[data]
    cut[1:] &= ~WHITE[data[:-1]] & (data[:-1] > 32)
    cut[2:] &= data[:-2] != 0xC2
    cut[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    cut[texts.offsets[:-1][texts.offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes slices of texts; ids of pieces met before come from memory."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], remembered: int = REMEMBERED) -> None:
        self.encode_pieces, self.remembered = encode, remembered
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.empty(0, dtype=np.uint64)
        self.begins = np.empty(0, dtype=np.int64)
        self.sizes = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.uint32)

    def _learn(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        data = texts.data.tobytes()
        found = self.encode_pieces([data[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ids = np.fromiter((i for x in found for i in x), dtype=np.uint32, count=int(sizes.sum()))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows of a slice in a row, and where those of each row begin and end."""
        if not len(texts.data):
            return np.empty(0, dtype=np.uint32), np.zeros(texts.rows + 1, dtype=np.int64)
        starts = cuts_of(texts)
        ends = np.append(starts[1:], len(texts.data))
        distinct, first, which = np.unique(
            span_hashes(_VALUES[texts.data], starts, ends), return_index=True, return_inverse=True
        )
        if len(self.hashes) > self.remembered:
            self._forget()
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        if new.any():
            self._learn(texts, starts[first[new]], ends[first[new]], distinct[new])
        at = np.searchsorted(self.hashes, distinct)[which]
        sizes = self.sizes[at]
        bounds = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.arange(bounds[-1]) + np.repeat(self.begins[at] - bounds[:-1], sizes)]
        return ids, bounds[np.searchsorted(starts, texts.offsets)]


def _joined(pieces: list[str]) -> Iterator[list[str]]:
    """Runs of pieces that one text could hold in a row, each with a cut before the next."""
    run: list[str] = []
    for piece in pieces:
        if run and (len(run) == JOINED or piece[:1] not in _BLANKS or not ("!" <= run[-1][-1:] <= "~" or run[-1][-1:].isalpha())):
            yield run
            run = []
        run.append(piece)
    if run:
        yield run


def library_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[list[int]]]:
    """Encode pieces by the tokenizers library, many in one call, as a call costs more than a short piece.

    Where a token starts in the joined text tells whose it is. Texts go one by one: the
    library spreads a batch over all cores, of which a task has only one.
    """

    def encode(pieces: list[str]) -> list[list[int]]:
        found = []
        for run in _joined(pieces):
            encoding = tokenizer.encode("".join(run), add_special_tokens=False)
            ids = encoding.ids
            if len(run) == 1:
                found.append(ids)
                continue
            starts = [a for a, _ in encoding.offsets]
            bounds = np.searchsorted(starts, list(accumulate(map(len, run[:-1])))).tolist()
            found += [ids[a:b] for a, b in zip([0, *bounds], [*bounds, len(ids)], strict=True)]
        return found

    return encode
