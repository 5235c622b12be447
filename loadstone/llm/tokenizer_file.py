"""Byte-pair vocabularies in the JSON files of public tokenizers."""

from __future__ import annotations

import json
import re
from functools import lru_cache
from pathlib import Path

import regex

#: Characters with Unicode's White_Space property, which tokenizers' ``\\s`` means.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes take
    the code points from 256 on in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class BytePairs:
    """Merges, symbol ids and special strings of one vocabulary.

    ``merges`` maps a pair of symbol ids to its rank and the id it becomes.
    ``inner`` and ``final`` hold the symbol of each byte within a piece and at
    its end; they differ where the vocabulary marks word ends.
    """

    def __init__(self, content: str):
        described = json.loads(content)
        model = described["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        self.merges = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)
        }
        letters = byte_letters()
        self.inner = [vocabulary[letters[b]] for b in range(256)]
        self.final = [vocabulary[letters[b] + suffix] for b in range(256)]
        self.specials = {t["content"]: t["id"] for t in described["added_tokens"]}
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        values = {c: b for b, c in letters.items()}
        self.spelled = {
            i: bytes(values[c] for c in token) for token, i in vocabulary.items() if all(c in values for c in token)
        } | {i: token.encode() for token, i in self.specials.items()}

    def parts(self, text: str) -> list[str]:
        """The text cut at special strings, which take the odd places."""
        return self.special.split(text) if self.special else [text]


@lru_cache(maxsize=4)
def parse(content: str) -> BytePairs:
    """The vocabulary of a tokenizer file's content, parsed once in each process."""
    return BytePairs(content)


def read(path: str) -> str:
    """Content of a tokenizer file on the driver; a few MB, which tasks are sent with the job."""
    return Path(path).read_text(encoding="utf-8")


def pattern(expression: str) -> regex.Pattern:
    """Compile a tokenizer's split pattern with its meaning of white space."""
    return regex.compile(expression.replace(r"[^\s", f"[^{SPACE}").replace(r"\S", f"[^{SPACE}]").replace(r"\s", f"[{SPACE}]"))
