"""What a comment says about the items it names, as features for a learned reader.

An item code is a letter and a number (``B12``, ``b-12``, ``B 12``). Whether a comment orders the
items that it names, and which of its numbers is a quantity, is left to a model; the functions
here only describe the text around a code or number.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np

CODE = re.compile(r"(?<![^\W_])([A-Za-z])[- ]?([0-9]{1,6})(?![^\W_])")
NUMBER = re.compile(r"[0-9]{1,6}")
WORD = re.compile(r"[^\W\d_]+|[?!]")
SPACES = re.compile(r"\s+")
#: Features are hashed to this many places.
PLACES = 1 << 16


@dataclass(frozen=True)
class Mention:
    code: str
    start: int
    end: int


def mentions(text: str) -> list[Mention]:
    return [Mention(m[1].upper() + str(int(m[2])), m.start(), m.end()) for m in CODE.finditer(text)]


def numbers(text: str, words: dict[str, int], taken: list[Mention]) -> list[tuple[int, int, int]]:
    """(value, start, end) of each number outside the ``taken`` codes, in digits or as a known word."""
    found = [(int(m[0]), m.start(), m.end()) for m in NUMBER.finditer(text)]
    found += [(words[m[0]], m.start(), m.end()) for m in WORD.finditer(text) if m[0] in words]
    return [n for n in found if all(n[2] <= m.start or n[1] >= m.end for m in taken)]


def hashed(features: set[str]) -> np.ndarray:
    return np.unique(np.fromiter((crc32(f.encode("utf-8", "replace")) % PLACES for f in features), np.int64, len(features)))


def order_features(text: str, found: list[Mention]) -> list[np.ndarray]:
    """For each mention of the lower-cased ``text``: its words, letter and neighbours."""
    bare = CODE.sub(" ", text)
    shared = {f"word {w}" for w in WORD.findall(bare)}
    features = []
    for place, m in enumerate(found):
        before, after = WORD.findall(text[max(0, m.start - 30) : m.start]), WORD.findall(text[m.end : m.end + 30])
        own = {f"letter {m.code[0]}", f"before {before[-1:]}", f"after {after[:1]}", f"gap {gap(text, found[place - 1].end, m.start) if place else None}", "all"}
        features.append(hashed(shared | own))
    return features


def gap(text: str, start: int, end: int) -> str:
    """The text between two places, ``far`` if there is much of it."""
    between = SPACES.sub(" ", text[start:end])
    return between if len(between) <= 6 else "far"


def quantity_features(text: str, mention: Mention, start: int, end: int) -> np.ndarray:
    """How a number at ``start`` stands to a mention: the side, the text between, and what follows."""
    if end <= mention.start:
        side = f"before {gap(text, end, mention.start)!r}"
    else:
        side = f"after {gap(text, mention.end, start)!r}"
    digits = text[start:end].isdigit()
    return hashed({side, f"{side} {digits}", f"{side} then {text[end : end + 1]!r}", "all"})
