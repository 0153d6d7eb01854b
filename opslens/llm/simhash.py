"""Near-duplicate texts by SimHash, found through an inverted index on the fingerprints' bytes.

Two 64-bit fingerprints that differ in d bits have at least 8 - d equal bytes.  The index lists
fingerprints by the values at three byte positions; the sets of positions are chosen so that any four
equal bytes contain one of them.  For each pair in a list the equal bytes are counted, and pairs that
reach the guaranteed number are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslens.llm.common import by_bytes, clean_column, numbered, stored, with_lookup
from opslens.llm.components import connected_components

SEED = 42
#: A longer list of the index is cut into blocks of this size, and each pair of blocks is compared on its own.
BLOCK = 1024
#: Up to this length all linked pairs of a list are returned; of longer ones, as many as connect the same fingerprints.
SHORT = 16

_LINKS = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text over its word shingles: a bit is set if it is set in over half of their hashes."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()  # lower-cases A-Z and splits at ASCII blanks alone
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxh64_intdigest(line, SEED)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-shingle] + 1])
    hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts.tolist(), ends[shingle - 1:].tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def position_sets(max_distance: int) -> list[tuple[int, ...]]:
    """Sets of byte positions, one of which lies within any 8 - ``max_distance`` positions.

    For four or more equal bytes 20 sets of three are enough: positions form
    three groups, and a set lies in one group or has two positions of a group
    and one of the next.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("fingerprints can be compared up to a distance of 7")
    if max_distance > 4:
        return list(combinations(range(8), 8 - max_distance))
    group = [0, 0, 0, 1, 1, 1, 2, 2]

    def chosen(positions):
        g = sorted(group[p] for p in positions)
        return g[0] == g[2] or tuple(g) in {(0, 0, 1), (1, 1, 2), (0, 2, 2)}

    return [p for p in combinations(range(8), 3) if chosen(p)]


def _list_pairs(lists: np.ndarray, values: np.ndarray, first_set: np.ndarray, max_distance: int):
    """Linked pairs within short lists. Each pair is returned from the first set of positions that it shares."""
    at = np.arange(len(lists))
    for gap in range(1, SHORT):
        at = at[at + gap < len(lists)]
        at = at[lists[at] == lists[at + gap]]
        if not len(at):
            return
        a, b = values[at], values[at + gap]
        equal = np.packbits((a ^ b).view(np.uint8).reshape(-1, 8) == 0, axis=1, bitorder="little")[:, 0]
        likely = (np.bitwise_count(equal) >= 8 - max_distance) & (first_set[equal] == lists[at] >> 24)
        a, b = a[likely], b[likely]
        near = np.bitwise_count(a ^ b) <= max_distance
        yield a[near], b[near]


def _connecting_pairs(values: np.ndarray, max_distance: int):
    """For each group of fingerprints that links connect, pairs of one of them with each other one."""
    differ = values[:, None] ^ values[None, :]
    near = np.bitwise_count(differ) <= max_distance
    left = near.sum(1) > 1
    while left.any():
        start = int(np.argmax(left))
        reached = np.zeros(len(values), dtype=bool)
        reached[start], edge = True, np.array([start])
        while len(edge):
            new = near[edge].any(0) & ~reached
            reached |= new
            edge = np.flatnonzero(new)
        left &= ~reached
        others = values[reached]
        yield np.full(len(others) - 1, others[0]), others[1:]


def _links(max_distance: int):
    sets = position_sets(max_distance)
    # for each pattern of equal bytes, the first set of positions within it
    first_set = np.array([next((i for i, s in enumerate(sets) if all(m >> p & 1 for p in s)), -1) for m in range(256)])

    def compare(lists, blocks, values):
        cuts = np.flatnonzero((np.diff(lists) != 0) | (np.diff(blocks) != 0)) + 1
        starts = np.concatenate([[0], cuts])
        sizes = np.diff(np.concatenate([starts, [len(lists)]]))
        short = np.repeat(sizes <= SHORT, sizes)
        yield from _list_pairs(lists[short], values[short], first_set, max_distance)
        for start, size in zip(starts[sizes > SHORT].tolist(), sizes[sizes > SHORT].tolist()):
            yield from _connecting_pairs(values[start:start + size], max_distance)

    def run(batches):
        rest = None
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if rest is not None:
                columns = [np.concatenate(c) for c in zip(rest, columns)]
            lists, blocks, values = columns
            # the last list may go on in the next batch
            open_ = int(np.argmax((lists == lists[-1]) & (blocks == blocks[-1])))
            rest = [c[open_:] for c in columns]
            if open_:
                yield from _batches(compare(lists[:open_], blocks[:open_], values[:open_].view(np.uint64)))
        if rest is not None:
            yield from _batches(compare(rest[0], rest[1], rest[2].view(np.uint64)))

    def _batches(pairs):
        for a, b in pairs:
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=_LINKS.names)

    return run


def fingerprint_links(values: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect all fingerprints (distinct, in column ``value``) which differ in ``max_distance`` bits or fewer.

    Every linked pair is connected by the result, directly or through other
    fingerprints that links connect with both.
    """
    def byte(p):
        return F.shiftrightunsigned("value", 8 * p).bitwiseAND(F.lit(255))

    keys = []
    for i, positions in enumerate(position_sets(max_distance)):
        key = F.lit(i << 24)
        for place, p in enumerate(positions[:3]):
            key = key + F.shiftleft(byte(p), 8 * place)
        keys.append(key.cast("long"))
    listed = values.select("value", F.explode(F.array(*keys)).alias("list"))
    long_lists = listed.groupBy("list").count().where(F.col("count") > BLOCK)
    long_lists = stored(long_lists.select("list", F.ceil(F.col("count") / BLOCK).cast("int").alias("n")), "long_lists")
    n = F.coalesce("n", F.lit(1))
    own, other = F.pmod(F.xxhash64("value"), n), F.col("other").cast("long")
    blocks = with_lookup(listed, long_lists, "list").select(
        "list", "value", own.alias("own"), F.explode(F.sequence(F.lit(0), n - 1)).alias("other"))
    blocks = blocks.select("list", (F.least("own", other) * (1 << 31) + F.greatest("own", other)).alias("block"), "value")
    return (blocks.repartition("list", "block").sortWithinPartitions("list", "block")
            .mapInArrow(_links(max_distance), _LINKS).distinct())


def simhash_groups(docs: DataFrame, shingle: int, max_distance: int, id_col: str = "doc_id", text_col: str = "text",
                   row_col: str | None = None) -> DataFrame:
    """Groups documents whose fingerprints are connected by links of ``max_distance`` or fewer differing bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits),
    ``component_id`` (the group's smallest id), ``kept`` (true for one row of
    each group, that with the smallest id) and ``row_col`` if given.

    Texts with fewer words than a shingle are hashed whole.  Null texts and
    texts without words have fingerprint zero, which is linked like any
    other.  Null ids come after all others.  An empty table gives none.
    """
    def run(batches):
        for batch in by_bytes(batches):
            prints = [fingerprint(t, shingle) for t in batch.column(2).to_pylist()]
            values = pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), values], names=["row", "id", "value"])

    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    source = docs.select(row.alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    prints = stored(source.mapInArrow(run, "row long, id long, value long"), "fingerprints")
    who = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    values = stored(prints.groupBy("value").agg(F.min(who).alias("first")), "distinct_fingerprints")
    roots = connected_components(fingerprint_links(values.select("value"), max_distance))
    grouped = values.join(roots, values["value"] == roots["node"], "left").select("value", "first", F.coalesce("root", "value").alias("root"))
    first = grouped.groupBy("root").agg(F.min("first").alias("first"))
    grouped = grouped.select("value", "root").join(first, "root").select("value", "first")
    hexed = F.lower(F.lpad(F.hex("value"), 16, "0"))
    return prints.join(grouped, "value").select(
        F.col("id").alias(id_col), hexed.alias("fingerprint"), F.col("first.id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"), *([F.col("row").alias(row_col)] if row_col else []))


def drop_near_copies(docs: DataFrame, shingle: int, max_distance: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group that :func:`simhash_groups` finds, with all its columns."""
    row = clean_column(docs.columns, "_row")
    docs = numbered(docs, "simhash_input", row)
    kept = simhash_groups(docs, shingle, max_distance, id_col, text_col, row).where("kept").select(row)
    return docs.join(kept, row, "left_semi").drop(row)
