import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from opslens.llm.components import connected_components
from opslens.llm.simhash import drop_near_copies, fingerprint, fingerprint_links, position_sets, simhash_groups


def groups(n, linked):
    """Smallest member of each item's group, by following links one by one."""
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_position_sets_cover_all_equal_bytes():
    for distance in range(8):
        sets = position_sets(distance)
        for equal in combinations(range(8), 8 - distance):
            assert any(set(s) <= set(equal) for s in sets)
    assert len(position_sets(4)) == 20


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "a b c d", "É é A\x1cb \x85 c D\te", "w1 w2 w3 w4 w5 W1 w2 w3 w4 w5", "x " * 9000])
def test_fingerprint(text):
    assert fingerprint(text, 4) == plain_fingerprint(text)


def test_all_links_connect(spark):
    r = random.Random(2)
    values = {r.getrandbits(64) for _ in range(300)}
    for _ in range(3):  # dense groups, some with longer lists than a block
        centre = r.getrandbits(64)
        values |= {centre ^ sum(1 << b for b in r.sample(range(20), r.randint(0, 5))) for _ in range(900)}
    values |= {v ^ sum(1 << b for b in r.sample(range(64), r.randint(3, 6))) for v in r.sample(sorted(values), 300)}
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "value long")
    place = {v: i for i, v in enumerate(signed)}
    links = [(place[x.a], place[x.b]) for x in fingerprint_links(df, 4).collect()]
    want = groups(len(values), ((i, j) for i, j in combinations(range(len(values)), 2) if (values[i] ^ values[j]).bit_count() <= 4))
    assert groups(len(values), links) == want


def test_components_of_long_paths_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 400)] + [(5, 5), (400, 130), (-3, 1), (1, -3)]
    got = {x.node: x.root for x in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 100 for i in [*range(101, 161), 400]} | {i: 7 for i in range(200, 400)} | {1: -3}
    assert got == want


# Made-up texts: near copies, texts without words, nulls, repeated rows.
BASE = [f"word{i}" for i in range(400)]
ROWS = [(4, " ".join(BASE)), (2, " ".join(BASE[:399] + ["other"])), (9, " ".join(BASE).upper()), (1, "something else entirely is here now"),
        (6, None), (5, " "), (5, " "), (None, ""), (None, "alone with no id"), (8, "long " * 90_000)]


def test_groups_of_documents(spark):
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in ROWS], "doc_id long, text string, value string, _row int")
    got = simhash_groups(df, 4, 4).collect()
    prints = [plain_fingerprint(t) for _, t in ROWS]
    roots = groups(len(ROWS), ((i, j) for i, j in combinations(range(len(ROWS)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4))
    want = []
    for (i, _), p, root in zip(ROWS, prints, roots):
        ids = [j for (j, _), other in zip(ROWS, roots) if other == root and j is not None]
        want.append((i, f"{p:016x}", min(ids, default=None)))
    assert sorted([(r.doc_id, r.fingerprint, r.component_id) for r in got], key=str) == sorted(want, key=str)
    assert sum(r.kept for r in got) == len(set(roots))
    kept = drop_near_copies(df, 4, 4)
    assert kept.columns == df.columns
    assert sorted([r.doc_id for r in kept.collect()], key=str) == sorted([r.doc_id for r in got if r.kept], key=str)


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string"), 4, 4).collect() == []
