import os
import random
import zlib

import numpy as np
import pytest

from opslens.llm import elias_fano
from opslens.llm.token_files import TokenFile, read_token_files, write_token_files
from opslens.llm.words import WordTable, tokenizer, words_between_blanks, words_with_blanks


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_sorted_numbers_come_back():
    r = random.Random(5)
    for n, top in ((0, 1), (1, 0), (1, 10**15), (3, 2), (700, 50), (3000, 10**9), (2000, 2**60)):
        values = sorted(r.randint(0, top) for _ in range(n))
        packed = elias_fano.SortedNumbers(elias_fano.encode(values))
        assert len(packed) == n
        assert packed.part(0, n).tolist() == values
        for i in {r.randrange(n) for _ in range(50)} if n else ():
            assert packed[i] == values[i]
            assert packed.part(i, min(n, i + 9)).tolist() == values[i:i + 9]


@pytest.mark.parametrize("name, split", [("byte_bpe_50k.json", words_with_blanks), ("word_bpe_49k.json", words_between_blanks)])
def test_words_have_the_ids_of_the_whole_text(tokenizers, name, split):
    path = os.path.join(tokenizers, name)
    table, r = WordTable(path), random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "B", "é", "1", "٣", "²", ".", "'s", "'", "\x1c", "\x85", "\xa0", " ", "<|endoftext|>",
             "<|startoftext|>", "é", "İ", "Σ", "中", "́", "\x00", "\U0001f600", "ß", "᠎", "​", "Å", "\r\n"]
    for _ in range(5000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 9)))
        ids = np.frombuffer(table.encode(split(text)), "<u2").tolist()
        assert ids == tokenizer(path).encode(text, add_special_tokens=False).ids, repr(text)


# Made-up texts: nulls, an empty and a very long one, ids that are missing, negative and repeated.
ROWS = [(5, "Hello there"), (-3, None), (None, "no id"), (9, ""), (9, "same id"), (7, "word " * 60_000), (2**40, "far")]


@pytest.mark.parametrize("file_tokens, file_docs", [(1, 99), (1 << 28, 99), (1 << 28, 2)])
def test_files_hold_the_ids_in_order(spark, tokenizers, file_tokens, file_docs):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    df = spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, path string")
    listed = write_token_files(df, path, end_id=1, file_tokens=file_tokens, file_docs=file_docs)
    assert all(r.n_docs <= file_docs for r in listed.collect())
    got = sorted(read_token_files(listed).collect(), key=lambda r: r.start)
    order = [(r.doc_id is not None, r.doc_id or 0) for r in got]
    assert order == sorted(order) and len(got) == len(ROWS)
    encode = lambda t: [*tokenizer(path).encode(t or "", add_special_tokens=False).ids, 1]
    crc = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    want = sorted(((i, len(encode(t)), crc(encode(t))) for i, t in ROWS), key=str)
    assert sorted([(r.doc_id, r.n_tokens, r.ids_crc32) for r in got], key=str) == want
    start = 0
    for r in got:
        assert r.start == start
        start += r.n_tokens


def test_single_documents_are_found(spark, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    df = spark.createDataFrame(ROWS, "doc_id long, text string").coalesce(1)
    for r in write_token_files(df, path, end_id=1).collect():
        f = TokenFile(r.path)
        for i, (doc_id, _, ids) in enumerate(f.documents(block=100)):
            assert f.doc_id(i) == doc_id and f.tokens(i).tolist() == ids.tolist()


def test_empty_table(spark, tokenizers):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(df, os.path.join(tokenizers, "word_bpe_49k.json"), 1)).collect() == []
