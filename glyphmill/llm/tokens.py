"""Token ids of whole texts, with each distinct word encoded once.

Public byte-pair tokenizers never form a token across the edge between a non-space character
and a following space. Texts are cut there, new pieces are encoded by the tokenizers library,
and the ids of known pieces are looked up, which gives the ids of the whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Pieces remembered by a Python worker; beyond that it starts afresh. Results don't depend on it.
MOST_PIECES = 500_000
#: Characters encoded at a time.
CHUNK_CHARS = 1 << 21

_WHITE = r"\t-\r\x20\x85\xa0  -     　"
_PIECES = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_UNUSUAL = re.compile(r"[^\S \n]|[ \n]{2}")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer's definition, to be sent to the tasks; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pieces(text: str) -> list[str]:
    if "\0" in text or _UNUSUAL.search(text):
        return _PIECES.findall(text)
    return text.replace("\n", "\0\n").replace(" ", "\0 ").split("\0")


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class Encoder:
    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.ids, self.starts = _Numbers(), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self) -> None:
        new, self.numbers.new = self.numbers.new, []
        ids, lengths = [self.ids], []
        for first in range(0, len(new), 10_000):
            group = new[first : first + 10_000]
            found = self.tokenizer.encode(group, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.uint32))
            lengths.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(group)))
        if new:
            self.ids = np.concatenate(ids)
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(lengths))])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.numbers) > MOST_PIECES:
            self._forget()
        numbers, counts = [], []
        for text in texts:
            found = pieces(text)
            numbers += map(self.numbers.__getitem__, found)
            counts.append(len(found))
        self._learn()
        words = np.array(numbers, np.int64)
        starts = self.starts[words]
        lengths = self.starts[words + 1] - starts
        ends = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return np.split(ids, ends[np.cumsum(counts[:-1], dtype=np.int64)]) if texts else []

    def batches(self, texts: list[str | None]):
        """The ids of each text in turn, encoded in groups of bounded size."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= CHUNK_CHARS:
                yield from self.encode(group)
                group, size = [], 0
        yield from self.encode(group)


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per tokenizer in each Python process, so that it keeps what it has seen."""
    return Encoder(definition)
