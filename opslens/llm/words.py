"""Splits texts into words that a BPE tokenizer encodes on their own, and encodes distinct words once.

A tokenizer first cuts a text into pieces and never merges across them.  The
splitters here only cut where the tokenizer also does, so the ids of a text
are those of its words, one after the other.
"""

from __future__ import annotations

import re
from functools import lru_cache

# White space as the tokenizers' patterns have it; Python also counts four control characters.
_BLANK, _SOLID = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
#: For byte-level BPE: a word takes the blank before it, and further blanks go to the word that they follow.
#: What follows a run of Latin letters is a word of its own, so that punctuation does not make new words.
_WITH_BLANKS = re.compile(
    rf"{_BLANK}?[{_LATIN}]+(?![^\W\d_])|{_BLANK}?{_SOLID}+(?:{_BLANK}+(?={_BLANK}{_SOLID}|\Z))?|{_BLANK}+(?={_BLANK}{_SOLID}|\Z)|{_BLANK}")
_SOLID_RUNS = re.compile(rf"{_SOLID}+")
_CONTROLS = re.compile(r"[\x1c-\x1f]")


def words_with_blanks(text: str, special: str = "<|endoftext|>") -> list[str]:
    """Words for a tokenizer that encodes blanks too; joined, they are the text.

    The tokenizer cuts out its special token first, so that is a word of its own.
    """
    if special not in text:
        return _WITH_BLANKS.findall(text)
    words = []
    for part in text.split(special):
        words += _WITH_BLANKS.findall(part)
        words.append(special)
    return words[:-1]


def words_between_blanks(text: str) -> list[str]:
    """Words for a tokenizer that drops blanks."""
    return _SOLID_RUNS.findall(text) if _CONTROLS.search(text) else text.split()


@lru_cache(maxsize=4)
def tokenizer(path: str):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(path)
    t.no_truncation()
    t.no_padding()
    return t


# An optional blank, Latin letters, and ASCII punctuation but for the apostrophe.
_PLAIN = re.compile(rf"( ?[{_LATIN}]+)([!-&(-/:-@\[-`{{-~]*)")
_PROBES = ["word", " Word", "Éa,", " straßen...", "a-", "THE!!", "x<|", " ÿ(", "Ørb"]


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def _plain_encoder(path: str):
    """Encodes a plain word by the tokenizer's merges alone, which spares most of its time; None if that differs."""
    t = tokenizer(path)
    model, letter = t.model, byte_letters()
    shown = {c: "".join(letter[b] for b in chr(c).encode()) for c in range(0x20, 0x100)}
    lower = t.normalizer is not None and t.normalizer.normalize_str("É") == "é"

    def encode(word: str) -> list[int] | None:
        found = _PLAIN.fullmatch(word)
        if not found:
            return None
        letters, rest = found.groups()
        if lower:
            letters = letters.lower().lstrip()
        ids = [x.id for x in model.tokenize(letters.translate(shown))]
        return ids + [x.id for x in model.tokenize(rest)] if rest else ids

    same = all(encode(w) == t.encode(w, add_special_tokens=False).ids for w in _PROBES)
    return encode if same else None


def encode_words(path: str, words: list[str]) -> list[list[int]]:
    """The ids of each word, as the tokenizer encodes it alone without special tokens around it."""
    plain = _plain_encoder(path)
    out = [plain(w) for w in words] if plain else [None] * len(words)
    others = [i for i, ids in enumerate(out) if ids is None]
    for i, e in zip(others, tokenizer(path).encode_batch_fast([words[i] for i in others], add_special_tokens=False)):
        out[i] = e.ids
    return out


class WordTable(dict):
    """Ids of words as packed 16-bit or 32-bit numbers. The first ``limit`` words are remembered."""

    def __init__(self, path: str, limit: int = 1_000_000):
        super().__init__()
        self.path, self.limit = path, limit
        self.width = 2 if tokenizer(path).get_vocab_size() <= 1 << 16 else 4

    def encode(self, words: list[str]) -> bytes:
        """The ids of ``words`` one after the other, each little-endian in ``width`` bytes."""
        try:
            return b"".join([self[w] for w in words])
        except KeyError:
            pass
        new = [w for w in dict.fromkeys(words) if w not in self]
        packed = {w: b"".join([i.to_bytes(self.width, "little") for i in ids]) for w, ids in zip(new, encode_words(self.path, new))}
        if len(self) < self.limit:
            self.update(packed)
        return b"".join([packed[w] if w in packed else self[w] for w in words])


@lru_cache(maxsize=2)
def word_table(path: str) -> WordTable:
    """The table of this process. Tasks that a worker runs one after the other share it."""
    return WordTable(path)
