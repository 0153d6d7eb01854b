import hashlib
import os
from collections import defaultdict

import pytest

from opslens.llm.token_pairs import align_distinct_texts, count_pairs, measure_alignment

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Made-up texts: special tokens as plain text, characters that one tokenizer changes, control characters, nulls, repeated rows.
ROWS = [(1, "The tokenizers disagree."), (2, "The tokenizers disagree."), (2, "The tokenizers disagree."), (3, None), (4, ""), (5, " "),
        (6, "a<|endoftext|>b </s><s>"), (7, "a▁b"), (8, "naïve 東京 🙂\n\tx  y"), (None, "no id here"), (10, "\x00\x1c é ﬁ"),
        (11, "disagree, again and again. " * 3000), (12, "x" * 50_000), (13, "<0x41> it's 'S 12345")]


def expected(rows):
    """The same measures from the tokenizers themselves, comparing every token with every token near it."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}

    def piece(i):
        p = second.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()

    def spans(ids, to_bytes):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at + len(to_bytes(i))))
            at = out[-1][2]
        return out, b"".join(map(to_bytes, ids))

    aligned, counts = [], defaultdict(int)
    for id_, text in rows:
        a, bytes_a = spans(first.encode(" " + (text or ""), add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in first.id_to_token(i)))
        b, bytes_b = spans(second.encode(text or ""), piece)
        if not text or not bytes_a == bytes_b == b" " + text.encode():
            aligned.append((id_, 0, 0, 0, [], ""))
            continue
        links, j = [], 0
        for i, start, end in a:
            while b[j][2] <= start:
                j += 1
            k = j
            while k < len(b) and b[k][1] < end:
                links.append((i, b[k][0]))
                k += 1
        for pair in set(links):
            counts[pair] += 1
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        parts = []
        ia = ib = 0
        for cut in cuts:
            sides = []
            for side, at in ((a, ia), (b, ib)):
                stop = at
                while stop < len(side) and side[stop][2] <= cut:
                    stop += 1
                sides.append((stop, ",".join(str(t[0]) for t in side[at:stop])))
            (ia, left), (ib, right) = sides
            parts.append(f"{left}|{right}")
        aligned.append((id_, len(a), len(b), len(cuts), links, hashlib.sha256(";".join(parts).encode()).hexdigest()))
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    return counts, [(id_, a, b, groups, len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), digest)
                    for id_, a, b, groups, links, digest in aligned]


@pytest.mark.parametrize("n_common", [1 << 18, 5])
def test_measures_match_the_tokenizers(spark, n_common):
    df = spark.createDataFrame([(*r, "extra") for r in ROWS], "doc_id long, text string, key string").repartition(3)
    got = [tuple(r) for r in measure_alignment(df, BYTES, PIECES, n_common=n_common).collect()]
    assert sorted(got, key=str) == sorted(expected(ROWS)[1], key=str)


def test_pair_counts(spark):
    df = spark.createDataFrame(ROWS, "doc_id long, text string")
    got = count_pairs(align_distinct_texts(df, BYTES, PIECES), PIECES).collect()
    counts, _ = expected(ROWS)
    assert {(r.id_a, r.id_b): r.n_docs for r in got} == counts
    assert all(r.best == (r.n_docs == max(n for (a, _), n in counts.items() if a == r.id_a)) for r in got)


def test_whole_table(spark, odd_dir):
    df = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
    got = [tuple(r) for r in measure_alignment(df, BYTES, PIECES).collect()]
    assert sorted(got, key=str) == sorted(expected(rows)[1], key=str)


def test_empty_table(spark):
    assert measure_alignment(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES).collect() == []
