"""Byte-level BPE encoding through a table of distinct words, and decoding through a table of pieces.

Texts are split into words, and each distinct word is encoded once.  Most words of a corpus are few
distinct ones: those travel to every task as a table of bounded size, so that a very common word moves
no rows.  All other words are sorted into a distributed table.  There each is encoded once, and its ids
go back to the positions where it occurs.  Long words are never in the first table, however common, so
their rows are spread by document and each task that has some encodes the word once.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslens.llm.common import by_bytes
from opslens.llm.words import byte_letters, encode_words, tokenizer, words_with_blanks

#: Words in the table that every task holds, and the longest of them in characters.
COMMON_WORDS, COMMON_CHARS = 1 << 18, 40
#: Texts that the common words are chosen from. The choice decides how words travel and never changes an id.
SAMPLE_TEXTS = 20_000
#: Texts that a task splits before it hands their words on.
TEXTS_AT_ONCE = 256

# A row's place is a hash of the document's text and, in the low 32 bits, the word's position plus 2. Before
# the words comes a row with all of the document's common words, for documents with an id or without one.
NAMED, UNNAMED, FIRST = 0, 1, 2


def _packed(path: str, words: list[str]) -> list[bytes]:
    return [np.array(ids, dtype="<u4").tobytes() for ids in encode_words(path, words)]


def common_words(texts: DataFrame, tokenizer_path: str, limit: int = COMMON_WORDS,
                 sample_texts: int = SAMPLE_TEXTS) -> tuple[list[str], list[bytes]]:
    """The most frequent words of a sample of ``texts`` (one string column), most frequent first, and their ids."""
    def count(batches):
        words = Counter()
        for batch in by_bytes(batches):
            for text in batch.column(0).to_pylist():
                words.update(w for w in words_with_blanks(text or "") if len(w) <= COMMON_CHARS)
        items = list(words.items())
        for i in range(0, len(items), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*items[i:i + 50_000]), (pa.string(), pa.int64()))],
                                             names=["word", "n"])

    def encode(batches):
        for batch in batches:
            ids = pa.array(_packed(tokenizer_path, batch.column(0).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=["word", "n", "ids"])

    total = texts.count()
    part = texts if total <= sample_texts else texts.sample(sample_texts / total, 0)
    counted = part.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    chosen = counted.orderBy(F.desc("n"), "word").limit(limit).repartition("word")
    found = sorted((-r.n, r.word, bytes(r.ids)) for r in chosen.mapInArrow(encode, "word string, n long, ids binary").toLocalIterator())
    return [word for _, word, _ in found], [ids for _, _, ids in found]


def _pack_places(places: list[int]) -> bytes:
    """Places in the table of common words as UTF-8, which gives the most frequent words one byte, and compressed."""
    import zstandard

    return zstandard.ZstdCompressor(level=3).compress("".join(map(chr, places)).encode("utf-8", "surrogatepass"))


def _unpack_places(data: bytes) -> map:
    import zstandard

    return map(ord, zstandard.ZstdDecompressor().decompress(data).decode("utf-8", "surrogatepass"))


def deal_words(rows: DataFrame) -> DataFrame:
    """Rows of (key, place, data) by word, and those of long words by word and document."""
    return rows.repartition("data", F.when(F.length("data") > COMMON_CHARS, F.col("key")))


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 n_common: int = COMMON_WORDS) -> DataFrame:
    """Encodes whole texts: one row per input row with its id and ``ids``, little-endian unsigned 32-bit numbers.

    The ids equal those that the tokenizer gives the whole text without
    adding special tokens.  A null text counts as empty and has no ids.
    Null and repeated document ids are allowed.  An empty table gives none.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    words, ids_of_words = common_words(source.select("text"), tokenizer_path, n_common)
    unknown, context = len(words), docs.sparkSession.sparkContext
    # apart, so that a worker holds only the half that its task needs
    places_of_words = context.broadcast({w: i for i, w in enumerate(words)})
    common_ids = context.broadcast([*ids_of_words, b""])
    del words, ids_of_words
    # Rows are told apart by id and text alone, so that a repeated task gives the same keys.
    # Without an id a second hash stands in for it.
    keyed = source.select(F.coalesce("id", F.xxhash64("text")).alias("key"), F.shiftleft(F.hash("text").cast("long"), 32).alias("start"),
                          F.when(F.col("id").isNull(), F.lit(UNNAMED)).otherwise(F.lit(NAMED)).alias("named"), "text")

    def split(batches, rare: bool):
        place = places_of_words.value
        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, len(b), TEXTS_AT_ONCE)):
            out = []
            for key, start, named, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = words_with_blanks(text)
                places = [place.get(w, unknown) for w in found]
                if rare:
                    out += [(key, start + FIRST + i, found[i]) for i in np.flatnonzero(np.array(places, dtype=np.int64) == unknown).tolist()]
                else:
                    out.append((key, start + named, _pack_places(places)))
            if out:
                yield _rows(out, pa.string() if rare else pa.binary())

    def _rows(rows, last):
        types = (pa.int64(), pa.int64(), last)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def encode_once(batches):
        """Rows come sorted by word; each distinct word is encoded once."""
        last, ids = None, b""
        for batch in batches:
            column = batch.column(2).to_pylist()
            distinct = [w for w, _ in groupby(column)]
            new = distinct[1:] if distinct[:1] == [last] else distinct
            packed = ([ids] if len(new) < len(distinct) else []) + _packed(tokenizer_path, new)
            last, ids = distinct[-1], packed[-1]
            data = [p for p, (_, same) in zip(packed, groupby(column)) for _ in same]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(data, pa.binary())], names=names)

    def assemble(batches):
        """Rows come sorted by document and position; first come the document's places in the common table."""
        table, last, owners, parts = common_ids.value, None, [], []

        def whole():
            return [(owner, b"".join(parts)) for owner in owners]

        for batch in batches:
            out = []
            for key, place, data in zip(*(c.to_pylist() for c in batch.columns)):
                hash_, position = place >> 32, place & 0xFFFFFFFF
                if (key, hash_) != last:
                    out += whole()
                    last, owners, parts = (key, hash_), [], []
                if position >= FIRST:
                    parts[position - FIRST] = data
                    continue
                owners.append(key if position == NAMED else None)  # a repeated row brings the same words again
                if len(owners) == 1:
                    parts = [table[p] for p in _unpack_places(data)]
            if out:
                yield _encoded(out)
        if owners:
            yield _encoded(whole())

    def _encoded(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary()))], names=["id", "ids"])

    names = ["key", "place", "data"]
    row = "key long, place long, data "
    rare = (deal_words(keyed.mapInArrow(lambda b: split(b, True), row + "string")).sortWithinPartitions("data")
            .mapInArrow(encode_once, row + "binary"))
    parts = keyed.mapInArrow(lambda b: split(b, False), row + "binary").unionByName(rare)
    return (parts.repartition("key").sortWithinPartitions("key", "place")
            .mapInArrow(assemble, "id long, ids binary").withColumnRenamed("id", id_col))


def _pieces(path: str) -> list[bytes]:
    """The bytes of each id. A byte-level vocabulary writes every byte as one printable character."""
    byte = {c: b for b, c in byte_letters().items()}
    t = tokenizer(path)
    out = [b""] * (max(t.get_vocab().values()) + 1)
    for piece, i in t.get_vocab().items():
        out[i] = bytes(byte[c] for c in piece) if all(c in byte for c in piece) else piece.encode()
    return out


def decode_ids(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Adds the text that the ids stand for, special tokens included.

    Ids are joined to their pieces by place: the table of pieces has one row
    per id, is bounded by the vocabulary, and is held by every task.  Bytes
    that are no UTF-8 become replacement characters; null ids give null.
    """
    piece = _pieces(tokenizer_path)

    def decode(batches):
        for batch in by_bytes(batches):
            column = batch.column(batch.schema.get_field_index(ids_col)).to_pylist()
            texts = [None if ids is None else b"".join([piece[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")
                     for ids in column]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, text_col])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField(text_col, T.StringType())]))


def digest_round_trip(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes and decodes all texts: the id, ``n_tokens``, and SHA-256 digests of the ids and of the decoded text."""
    decoded = decode_ids(encode_texts(docs, tokenizer_path, id_col, text_col), tokenizer_path)
    return decoded.select(id_col, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
