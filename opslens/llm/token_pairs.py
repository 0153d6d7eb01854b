"""Aligns the tokens that two tokenizers make of the same texts, and counts which ids stand for the same characters.

Both tokenizers see the same bytes: a space and the text.  Where tokens of both end at the same byte, a group ends.  Two
tokens are linked when their bytes overlap.  How often a pair of ids is linked in a corpus tells which id of one
vocabulary best stands for an id of the other.

Equal texts meet in one shuffle by the full text.  Each distinct text is encoded and aligned once, its pairs count as
many times as it occurs, and its measures are joined back to all its documents.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslens.llm.common import by_bytes, stored, with_lookup
from opslens.llm.words import byte_letters

#: How byte-level BPE vocabularies of this kind cut a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs of ids whose counts every task holds. The counts of all others are joined by shuffling.
COMMON_PAIRS = 1 << 18

_ALIGNED = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("n_docs", T.LongType()),
    T.StructField("n_a", T.LongType()), T.StructField("n_b", T.LongType()),
    T.StructField("n_groups", T.LongType()), T.StructField("n_links", T.LongType()),
    T.StructField("groups_sha256", T.StringType()),
    T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.IntegerType())),
])
_ARROW = {T.BinaryType(): pa.binary(), T.LongType(): pa.int64(), T.StringType(): pa.string(),
          T.ArrayType(T.LongType()): pa.list_(pa.int64()), T.ArrayType(T.IntegerType()): pa.list_(pa.int32())}
_SCHEMA = pa.schema([(f.name, _ARROW[f.dataType]) for f in _ALIGNED])


class _Vocabulary:
    """A tokenizer without special tokens: its ids for each of some texts, and the bytes of each id."""

    def __init__(self, encode, pieces: dict[int, bytes]):
        self.encode = encode
        self.pieces = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.lengths = np.array([len(p) for p in self.pieces], dtype=np.int64)


@lru_cache(maxsize=2)
def byte_vocabulary(path: str) -> _Vocabulary:
    """A byte-level BPE tokenizer in JSON, whose ids follow the order of its merges."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        stored_tokenizer = json.load(f)
    special = {t["content"] for t in stored_tokenizer["added_tokens"]}
    byte = {letter: b for b, letter in byte_letters().items()}
    ranks = {bytes(byte[c] for c in piece): i for piece, i in stored_tokenizer["model"]["vocab"].items() if piece not in special}
    encoding = tiktoken.Encoding(path, pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    return _Vocabulary(lambda texts: [encoding.encode_to_numpy(" " + t, disallowed_special=()) for t in texts], {i: p for p, i in ranks.items()})


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> _Vocabulary:
    """A SentencePiece model, which puts a space before the text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
              for i in range(model.vocab_size())}
    return _Vocabulary(lambda texts: model.encode(texts, num_threads=1), pieces)


class Aligner:
    """Aligns the ids of two tokenizers over the same bytes."""

    def __init__(self, a: _Vocabulary, b: _Vocabulary):
        self.a, self.b = a, b
        # each id in decimal, followed by a comma or by the end of its side of a group
        self.names = [b"%d%s" % (i, end) for v, last in ((a, b"|"), (b, b";")) for i in range(len(v.pieces)) for end in (b",", last)]

    def align(self, ids_a, ids_b) -> tuple[int, np.ndarray, bytes]:
        """The number of groups, the linked pairs in order, and the groups in text.

        A pair is the number ``id in a * size of b + id in b``.
        """
        ids_a, ids_b = np.asarray(ids_a, dtype=np.int64), np.asarray(ids_b, dtype=np.int64)
        ends_a, ends_b = np.cumsum(self.a.lengths[ids_a]), np.cumsum(self.b.lengths[ids_b])
        mark = np.zeros(ends_a[-1] + 1, dtype=np.int8)
        mark[ends_a] = 1
        mark[ends_b] += 2
        ends = mark[mark > 0]  # every end of a token is the end of one link
        in_a, in_b = ends & 1, ends >> 1
        pairs = ids_a[np.cumsum(in_a) - in_a] * len(self.b.pieces) + ids_b[np.cumsum(in_b) - in_b]
        last_a, last_b = mark[ends_a] == 3, mark[ends_b] == 3  # the last token of each group
        group = np.concatenate([2 * (np.cumsum(last_a) - last_a), 2 * (np.cumsum(last_b) - last_b) + 1])
        name = np.concatenate([2 * ids_a + last_a, 2 * (len(self.a.pieces) + ids_b) + last_b])
        text = b"".join(map(self.names.__getitem__, name[np.argsort(group, kind="stable")].tolist()))[:-1]
        return int(np.count_nonzero(last_a)), pairs, text


@lru_cache(maxsize=2)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_vocabulary(byte_path), piece_vocabulary(piece_path))


def _align_texts(batches, byte_path: str, piece_path: str):
    """Rows of (text, n_docs) as rows of ``_ALIGNED``."""
    both = aligner(byte_path, piece_path)
    for batch in by_bytes(batches):
        texts, counts = (c.to_pylist() for c in batch.columns)
        rows = []
        for text, n, ids_a, ids_b in zip(texts, counts, both.a.encode(texts), both.b.encode(texts)):
            data = text.encode()
            key = hashlib.sha256(data).digest()
            # Byte-level ids always give the text back.
            if not data or b"".join(map(both.b.pieces.__getitem__, ids_b)) != b" " + data:
                rows.append((key, n, 0, 0, 0, 0, "", [], []))
                continue
            n_groups, pairs, groups = both.align(ids_a, ids_b)
            distinct, times = np.unique(pairs, return_counts=True)
            rows.append((key, n, len(ids_a), len(ids_b), n_groups, len(pairs), hashlib.sha256(groups).hexdigest(), distinct, times))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _SCHEMA.types)], schema=_SCHEMA)


def align_distinct_texts(docs: DataFrame, byte_path: str, piece_path: str, text_col: str = "text") -> DataFrame:
    """Encodes and aligns each distinct text of ``docs`` once.

    ``byte_path`` names a byte-level BPE tokenizer in JSON, ``piece_path`` a SentencePiece model; texts that spell a
    special token hold plain characters.  Returns per text ``key`` (SHA-256 of the text), ``n_docs`` (how many rows have
    it), the numbers of tokens, groups and links, ``groups_sha256``, and the distinct linked ``pairs`` with how many
    ``times`` each is linked.  A text that the second tokenizer does not give back byte for byte has zeros and no digest,
    as has an empty one.  A null text counts as empty.
    """
    texts = docs.groupBy(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).agg(F.count("*").alias("n_docs"))
    return stored(texts.mapInArrow(lambda batches: _align_texts(batches, byte_path, piece_path), _ALIGNED), "aligned_texts")


def count_pairs(aligned: DataFrame, piece_path: str) -> DataFrame:
    """In how many documents each pair of ids is linked: ``pair``, ``id_a``, ``id_b``, ``n_docs``, ``best``.

    ``best`` marks the highest count of each ``id_a``, ties included: what best stands for it in the other vocabulary.
    """
    width = len(piece_vocabulary(piece_path).pieces)
    counts = stored(aligned.select(F.explode("pairs").alias("pair"), "n_docs").groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
                    .select("pair", F.expr(f"pair div {width}").alias("id_a"), (F.col("pair") % width).alias("id_b"), "n_docs"), "pair_counts")
    highest = counts.groupBy("id_a").agg(F.max("n_docs").alias("highest"))  # at most one row per id of the vocabulary
    return counts.join(F.broadcast(highest), "id_a").select("pair", "id_a", "id_b", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best"))


def _score(aligned: DataFrame, counts: DataFrame, n_common: int) -> DataFrame:
    """Per text, ``n_best`` and ``count_sum`` over its links.

    The most frequent pairs go to every task.  No other pair is in more than one of ``n_common`` links, so joining those
    by shuffling gathers no large group.
    """
    links = aligned.select("key", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("key", F.col("link.pairs").alias("pair"), "link.times")
    measures = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum")]
    common = stored(counts.orderBy(F.desc("n_docs"), "pair").limit(n_common).select("pair", "n_docs", "best"), "common_pairs")
    rare = stored(counts.join(F.broadcast(common.select("pair")), "pair", "left_anti").select("pair", "n_docs", "best"), "rare_pairs")
    scored = links.join(F.broadcast(common), "pair").groupBy("key").agg(*measures)
    if rare.isEmpty():
        return scored
    others = links.join(F.broadcast(common.select("pair")), "pair", "left_anti").join(rare, "pair").groupBy("key").agg(*measures)
    return scored.unionByName(others).groupBy("key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def measure_alignment(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text",
                      n_common: int = COMMON_PAIRS) -> DataFrame:
    """How well two tokenizers agree on each document, measured against the whole corpus.

    Returns one row per input row: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links
    that are the best of their first id in the corpus), ``count_sum`` (in how many documents each link's pair is linked,
    summed over links) and ``groups_sha256``.  See :func:`align_distinct_texts` for null, empty and other texts without
    tokens.  Repeated rows and ids and null ids keep their rows; other columns are not read.  An empty table gives none.
    """
    aligned = align_distinct_texts(docs, byte_path, piece_path, text_col)
    scores = _score(aligned, count_pairs(aligned, piece_path), n_common)
    no_links = {"n_best": 0, "count_sum": 0}
    texts = stored(aligned.drop("pairs", "times", "n_docs").join(scores, "key", "left").na.fill(no_links), "aligned_measures")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("key"))
    return with_lookup(rows, texts, "key").select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
