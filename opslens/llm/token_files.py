"""Binary files of token ids with compact document boundaries.

A file holds, in this order:

* the ids of its documents one after the other, little-endian, 2 or 4 bytes each;
* the Elias-Fano coded document ids, as differences to the smallest;
* the Elias-Fano coded boundaries: where each document starts, and the end of the last;
* a footer of fixed size: sizes of both sections, smallest document id, number of documents
  without an id (they come first), bytes per token id, and the mark ``TOKENS01``.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslens.llm import elias_fano, files
from opslens.llm.common import stored
from opslens.llm.words import word_table, words_between_blanks
from opslens.session import new_work_dir

MARK = b"TOKENS01"
_FOOTER = struct.Struct("<QQqQB8s")
#: A task starts a new file when one has this many token ids,
FILE_TOKENS = 1 << 28
#: ... or this many documents, whose ids and lengths a task holds until the file is done.
FILE_DOCS = 1 << 18

_FILES = T.StructType([T.StructField("part", T.LongType()), T.StructField("path", T.StringType()),
                       T.StructField("n_docs", T.LongType()), T.StructField("n_tokens", T.LongType())])
_DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType())])


class _Writer:
    def __init__(self, folder: str, width: int):
        self.out, self.path = files.create(folder, ".tokens")
        self.width, self.doc_ids, self.lengths, self.tokens = width, [], [], 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.out.write(ids)
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // self.width)
        self.tokens += self.lengths[-1]

    def close(self) -> dict:
        known = np.array([i for i in self.doc_ids if i is not None], dtype=np.int64)
        smallest = int(known[0]) if len(known) else 0
        ids = elias_fano.encode((known - smallest).astype(np.uint64))
        bounds = elias_fano.encode(np.concatenate([[0], np.cumsum(self.lengths, dtype=np.int64)]))
        self.out.write(ids + bounds + _FOOTER.pack(len(ids), len(bounds), smallest, len(self.doc_ids) - len(known), self.width, MARK))
        self.out.close()
        return {"path": self.path, "n_docs": len(self.doc_ids), "n_tokens": self.tokens}


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        self.file = files.open_for_reading(path)
        size = self.file.size()
        n_ids, n_bounds, self.smallest, self.unnamed, self.width, mark = _FOOTER.unpack(self.file.read_at(_FOOTER.size, size - _FOOTER.size))
        if mark != MARK:
            raise ValueError(f"{path} is not a file of token ids")
        data = self.file.read_at(n_ids + n_bounds, size - _FOOTER.size - n_ids - n_bounds)
        self.ids, self.bounds = elias_fano.SortedNumbers(data[:n_ids]), elias_fano.SortedNumbers(data[n_ids:])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def doc_id(self, i: int) -> int | None:
        return None if i < self.unnamed else self.ids[i - self.unnamed] + self.smallest

    def tokens(self, i: int) -> np.ndarray:
        """The token ids of the file's document number ``i``."""
        return self._read(self.bounds[i], self.bounds[i + 1])

    def _read(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at((end - start) * self.width, start * self.width), f"<u{self.width}")

    def documents(self, block: int = 1 << 22):
        """All documents in order: id, start in the file, token ids."""
        i = 0
        while i < len(self):
            stop = min(len(self), i + 4096)
            bounds = self.bounds.part(i, stop + 1)
            stop = i + max(1, int(np.searchsorted(bounds, bounds[0] + block, "right")) - 1)  # a long document alone
            stop = min(stop, i + len(bounds) - 1)
            tokens = self._read(int(bounds[0]), int(bounds[stop - i]))
            named = self.ids.part(max(0, i - self.unnamed), max(0, stop - self.unnamed)) + self.smallest
            names = [None] * (stop - i - len(named)) + named.tolist()
            for name, a, b in zip(names, bounds[:stop - i].tolist(), bounds[1:stop - i + 1].tolist()):
                yield name, a, tokens[a - int(bounds[0]):b - int(bounds[0])]
            i = stop


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", file_tokens: int = FILE_TOKENS, file_docs: int = FILE_DOCS) -> DataFrame:
    """Encodes every text, appends ``end_id`` and writes the ids in ascending order of the document id.

    For tokenizers that drop blanks between words.  Each distinct word is
    encoded once per worker process, up to a million of them.  Returns the files in order: ``path``,
    ``first_token`` (token ids in all files before), ``n_docs``, ``n_tokens``.

    A null text counts as empty and holds only ``end_id``.  Documents without
    an id come first, and those with the same id follow each other.  An
    empty table gives no file.
    """
    folder = folder or new_work_dir(docs.sparkSession, "token_files")
    files.make_folder(folder)

    def write(batches):
        table, writer = word_table(tokenizer_path), None
        end, part = end_id.to_bytes(table.width, "little"), TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                writer = writer or _Writer(folder, table.width)
                writer.add(doc_id, table.encode(words_between_blanks(text or "")) + end)
                if writer.tokens >= file_tokens or len(writer.doc_ids) >= file_docs:
                    yield pa.RecordBatch.from_pylist([{"part": part} | writer.close()])
                    writer, part = None, part + 1
        if writer:
            yield pa.RecordBatch.from_pylist([{"part": part} | writer.close()])

    in_order = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
                .repartitionByRange("id").sortWithinPartitions("id"))
    written = stored(in_order.mapInArrow(write, _FILES), "token_file_list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return written.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_token"), "n_docs", "n_tokens")


def read_token_files(token_files: DataFrame) -> DataFrame:
    """Reads the files that :func:`write_token_files` lists: one row per document.

    ``start`` is the number of token ids in all documents before it, and
    ``ids_crc32`` the checksum of its ids as 32-bit numbers.
    """
    def read(batches):
        for batch in batches:
            for path, first in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                for doc_id, start, ids in TokenFile(path).documents():
                    rows.append((doc_id, first + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    if len(rows) == 10_000:
                        yield _rows(rows)
                        rows = []
                if rows:
                    yield _rows(rows)

    def _rows(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=_DOCUMENTS.names)

    listed = token_files.select("path", "first_token")
    return listed.repartition(max(1, min(10_000, listed.count()))).mapInArrow(read, _DOCUMENTS)
