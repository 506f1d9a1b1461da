"""Byte-level BPE ids from the JSON text of a tokenizer file.

``tiktoken`` encodes several times faster than ``tokenizers`` and gives the same ids,
but its pattern fails on very long runs of white space. Texts that hold such a run are
encoded by ``tokenizers``.
"""

from __future__ import annotations

import json
import re

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")
LONG_SPACE = 10_000
_LONG_SPACE = re.compile(r"\s{%d}" % LONG_SPACE)

_LOADED: dict = {}


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    bytes stand for themselves, the others take the code points from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """An encoder for one vocabulary; the ids follow the merge order, which it thereby names."""

    def __init__(self, vocabulary: str):
        import tiktoken

        letters = _byte_letters()
        parsed = json.loads(vocabulary)
        self._vocabulary = vocabulary
        self._slow: dict = {}
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in parsed["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                                       special_tokens=special)
        named = {i: token for token, i in ranks.items()} | {
            i: text.encode() for text, i in special.items()}
        self.token_bytes = [named.get(i, b"") for i in range(max(named) + 1)]

    def encode(self, text: str, special: bool = True) -> list[int]:
        """The ids of a text; ``special`` reads the names of special tokens as these tokens."""
        if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
            return self._tokenizer(special).encode(text, add_special_tokens=False).ids
        return self._fast.encode(text, allowed_special="all") if special else \
            self._fast.encode_ordinary(text)

    def _tokenizer(self, special: bool):
        if special not in self._slow:
            from tokenizers import Tokenizer

            self._slow[special] = Tokenizer.from_str(self._vocabulary)
            self._slow[special].encode_special_tokens = not special
        return self._slow[special]


def byte_bpe(vocabulary: str) -> ByteBpe:
    """The encoder of a vocabulary, loaded once per process."""
    key = hash(vocabulary)
    if key not in _LOADED:
        _LOADED[key] = ByteBpe(vocabulary)
    return _LOADED[key]
