"""Finds license notices in texts, also when they were edited.

Templates are cut into runs of three words.  Winnowing keeps some of the runs as fingerprints: of each
four neighbours the one with the smallest hash.  An inverted index from fingerprints to places in the
templates gives candidates.  For each candidate the text around it is aligned with the template, within
a band of a few inserted or missing words.

Notices of related licenses differ in few words.  Of overlapping matches the one with most words wins, and
words that a template shares with its name, such as its version, have to match.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.notices import NOTICES

#: Words in a fingerprint, neighbours that winnowing chooses from, and words that an alignment may be off by.
RUN, WINDOW, BAND = 3, 4, 8
#: Runs of a template up to which all are fingerprints.
SHORT = 16
#: Share of a template's words that a match has at least.
COVERAGE = 0.8

_WORD = re.compile(r"\w+")


def _codes(words: list[str], known: dict[str, int]) -> np.ndarray:
    return np.array([known.get(w, 0) for w in words], dtype=np.int64)


def _runs(codes: np.ndarray) -> np.ndarray:
    """Each three neighbouring codes as one number; -1 where a word occurs in no template."""
    parts = [codes[i:len(codes) - RUN + 1 + i] for i in range(RUN)]
    return np.where((parts[0] > 0) & (parts[1] > 0) & (parts[2] > 0), (parts[0] << 40) + (parts[1] << 20) + parts[2], -1)


def winnow(runs: list[int]) -> list[int]:
    """Places of the runs that serve as fingerprints: the smallest hash of each window, the last one if equal."""
    hashes = [crc32(r.to_bytes(8, "little")) for r in runs]
    return sorted({min(range(i, min(i + WINDOW, len(runs))), key=lambda j: (hashes[j], -j)) for i in range(max(1, len(runs) - WINDOW + 1))})


class Templates:
    """License texts with the inverted index of their fingerprints."""

    def __init__(self, notices: Mapping[str, str]):
        self.names = list(notices)
        words = [_WORD.findall(t.lower()) for t in notices.values()]
        if short := [n for n, w in zip(self.names, words) if len(w) < RUN]:
            raise ValueError(f"a template needs at least {RUN} words: {short}")
        self.known = {w: i for i, w in enumerate(dict.fromkeys(w for ws in words for w in ws), 1)}
        self.codes = [tuple(_codes(w, self.known).tolist()) for w in words]
        self.counts = [Counter(c) for c in self.codes]
        self.named = [{self.known[w] for w in _WORD.findall(n.lower()) if w in ws} for n, ws in zip(self.names, words)]
        self.index: dict[int, list[tuple[int, int]]] = {}
        for t, codes in enumerate(self.codes):
            runs = _runs(np.array(codes)).tolist()
            # one changed word can hit the only fingerprint of a short notice, so all of its runs serve
            for place in winnow(runs) if len(runs) > SHORT else range(len(runs)):
                self.index.setdefault(runs[place], []).append((t, place))
        self.fingerprints = np.array(sorted(self.index))

    def scan(self, text: str, coverage: float) -> list[tuple]:
        """Matches in a text: (template, coverage, start, end, spans), by start. Places are characters from 0."""
        codes = _codes(_WORD.findall(text.lower()), self.known)
        if len(codes) < RUN:
            return []
        runs = _runs(codes)
        hits = np.flatnonzero(np.isin(runs, self.fingerprints))
        if not len(hits):
            return []
        found, tried, present = [], set(), set(codes.tolist())
        for hit in hits.tolist():
            for t, place in self.index[int(runs[hit])]:
                if not self.named[t] <= present:
                    continue
                first, band = hit - place, _band(self.codes[t])
                if (t, first) in tried:
                    continue  # the same alignment, from a fingerprint before
                tried.add((t, first))
                start = max(0, first - band)
                window = tuple(codes[start:first + len(self.codes[t]) + band].tolist())
                if (self.counts[t] & Counter(window)).total() < coverage * len(self.codes[t]):
                    continue  # too few of the words in any order
                matched = align(self.codes[t], window, first - start)
                if len(matched) >= coverage * len(self.codes[t]) and self.named[t] <= {window[m] for m in matched}:
                    found.append((len(matched), t, [start + m for m in matched]))
        if not found:
            return []
        words = [m.span() for m in _WORD.finditer(text.lower())]
        if len(text.lower()) != len(text):  # a few letters grow when lower-cased
            words = _original_places(text, words)
        out, taken = [], np.zeros(len(codes), bool)
        for n, t, matched in sorted(found, key=lambda f: (-f[0], len(self.codes[f[1]]), f[1], f[2])):
            if taken[matched].any():
                continue  # part of a longer match
            taken[matched[0]:matched[-1] + 1] = True
            cuts = [0, *(i for i in range(1, n) if matched[i] != matched[i - 1] + 1), n]
            spans = [(words[matched[a]][0], words[matched[b - 1]][1]) for a, b in zip(cuts, cuts[1:])]
            out.append((self.names[t], n / len(self.codes[t]), spans[0][0], spans[-1][1], spans))
        return sorted(out, key=lambda m: m[2])


def _original_places(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    place = [i for i, c in enumerate(text) for _ in c.lower()] + [len(text)]
    return [(place[a], place[b - 1] + 1) for a, b in spans]


def _band(template: tuple[int, ...]) -> int:
    return min(BAND, len(template) // 2)


@lru_cache(maxsize=10_000)
def align(template: tuple[int, ...], window: tuple[int, ...], diagonal: int) -> tuple[int, ...]:
    """Places in ``window`` whose words match the template in the best alignment within the band.

    A match counts 1, and a replaced, inserted or missing word -1.  Words of
    the window before and after the template are free.
    """
    band, bad = _band(template), -10**9
    width = 2 * band + 1
    # cell (i, k): i template words against the window up to word i + diagonal - band + k
    score, back = [0] * width, []
    for i, word in enumerate(template, 1):
        row, moves = [bad] * width, [0] * width
        for k in range(width):
            j = i + diagonal - band + k
            if j < 0 or j > len(window):
                continue
            best, move = bad, 0
            if j > 0:
                best, move = score[k] + (1 if window[j - 1] == word else -1), 1
            if k + 1 < width and score[k + 1] - 1 > best:
                best, move = score[k + 1] - 1, 2
            if k and row[k - 1] - 1 > best:
                best, move = row[k - 1] - 1, 3
            row[k], moves[k] = best, move
        score = row
        back.append(moves)
    i, k, matched = len(template), max(range(width), key=lambda k: (score[k], -abs(k - band))), []
    while i:
        j, move = i + diagonal - band + k, back[i - 1][k]
        if move == 1:
            if window[j - 1] == template[i - 1]:
                matched.append(j - 1)
            i -= 1
        elif move == 2:
            i, k = i - 1, k + 1
        elif move == 3:
            k -= 1
        else:
            break
    return tuple(reversed(matched))


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] | None = None, coverage: float = COVERAGE, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per license notice found in a text.

    Columns: the id, ``license`` (the template's name), ``coverage`` (share of
    the template's words that match in order, at least the one asked for),
    ``start`` and ``end`` (characters from 0) and ``spans`` (the parts that
    match without a gap).  Of overlapping matches the one with most words is
    returned, and of equal ones the one with the shorter template.  Words that
    a template shares with its name have to match.  Case, punctuation and line breaks do not matter.

    ``notices`` are the templates by name, ``NOTICES`` if not given; every
    task holds them.  Null and empty texts have no notices.  Rows with equal
    or null ids are scanned each.  An empty table gives none.
    """
    templates = Templates(NOTICES if notices is None else notices)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    types = (pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.list_(span))

    def scan(batches):
        for batch in batches:
            rows = [(id_, *match[:4], [{"start": a, "end": b} for a, b in match[4]])
                    for id_, text in zip(*(c.to_pylist() for c in batch.columns)) for match in templates.scan(text or "", coverage)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (batch.schema[0].type, *types))],
                                                 names=["id", "license", "coverage", "start", "end", "spans"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scan, f"id {kind}, license string, coverage double, start long, end long, spans array<struct<start: long, end: long>>") \
        .withColumnRenamed("id", id_col)
