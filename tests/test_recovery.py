import datetime as dt
import random
from decimal import Decimal

import pytest

from opslens.functions.ranges import covered_points
from opslens.operators import recovery as R
from opslens.session import new_work_dir

UUID_A, UUID_B = "aaaaaaaa-0000-0000-0000-000000000001", "BBBBBBBB-0000-0000-0000-000000000002"
EVENTS = "instance string, segment string, pos long, ts timestamp, event_type short, event_size long, source_uuid string, gno long"
CHANGES = ("instance string, segment string, pos long, row_no short, ts timestamp, source_uuid string, gno long, op string, "
           "account_id long, balance decimal(18,2), status string")


def made_up_log(seed):
    """Transactions over several segments: some changes go on in the next segment, one event has no number, rows repeat."""
    rng, events, changes, transactions = random.Random(seed), [], [], []
    now = dt.datetime(2026, 12, 30)
    for instance in ("db1", "db2"):
        gno = {UUID_A: 0, UUID_B: 0}
        for segment in ("log.000001", "log.000002", "log.000004"):
            pos = 4
            for _ in range(rng.randint(0, 6)):
                uuid = UUID_A if segment < "log.000004" else UUID_B
                gno[uuid] += rng.choice((1, 1, 2))
                named = rng.random() > 0.1
                events.append((instance, segment, pos, now, 33, 50, uuid if named else None, gno[uuid] if named else None))
                if named:
                    transactions.append((instance, uuid, gno[uuid], []))
                for _ in range(rng.randint(0, 3)):
                    pos += 10
                    for row_no in range(rng.randint(1, 2)):
                        op = rng.choice(("upsert", "upsert", "delete"))
                        value = (Decimal(rng.randint(1, 99)), "open") if op == "upsert" else (None, None)
                        row = (instance, segment, pos, row_no, now, uuid, gno[uuid], op, rng.randint(1, 5), *value)
                        changes += [row] * rng.choice((1, 1, 2))
                        if transactions and transactions[-1][0] == instance:
                            transactions[-1][3].append(row)
                pos += 10
    return events, changes, transactions


def replayed(transactions, targets):
    table = {}
    for instance in targets:
        own = [t for t in transactions if t[0] == instance]
        for tx in own[:targets[instance]]:
            for row in tx[3]:
                if row[7] == "delete":
                    table.pop((instance, row[8]), None)
                else:
                    table[instance, row[8]] = row[9:]
    return sorted((*k, *v) for k, v in table.items())


@pytest.mark.parametrize("seed", [1, 2])
def test_restore_does_not_depend_on_the_snapshot(spark, seed):
    events, changes, transactions = made_up_log(seed)
    ev, ch = spark.createDataFrame(events, EVENTS).repartition(3), spark.createDataFrame(changes, CHANGES).repartition(3)
    count = {i: sum(t[0] == i for t in transactions) for i in ("db1", "db2")}

    def gtid(share):
        at = {i: max(1, round(n * share)) for i, n in count.items() if n}
        rows = [(i, *[t for t in transactions if t[0] == i][n - 1][1:3]) for i, n in at.items()]
        return at, spark.createDataFrame(rows, "instance string, source_uuid string, gno long")

    at, targets = gtid(0.8)
    for share in (0.0, 0.5, 0.8):
        path = new_work_dir(spark, "t_table_snapshot")
        early, snapshot = gtid(share)
        R.write_table_snapshot(ch, ev, ["account_id"], snapshot, path)
        assert sorted(tuple(r) for r in spark.read.parquet(f"{path}/table").collect()) == replayed(transactions, early)
        got = R.restore_to_transaction(spark, path, ch, ev, ["account_id"], targets)
        assert sorted(tuple(r) for r in got.collect()) == replayed(transactions, at)


def test_covered_points_across_bucket_edges(spark):
    ranges = spark.createDataFrame([("a", 1, 3), ("a", 4, 9), ("a", 15, 15), ("b", 8, 8)], "k string, lo long, hi long")
    points = spark.createDataFrame([(k, i, "x") for k in "abc" for i in range(20)], "k string, n long, extra string")
    got = covered_points(points, ranges, ["k"], "n", bucket=4).collect()
    assert len(got) == 60
    inside = {("a", i) for i in [*range(1, 10), 15]} | {("b", 8)}
    assert {(r.k, r.n) for r in got if r.covered} == inside


def test_readiness_against_a_scan_of_the_segments(spark):
    rng = random.Random(3)
    names = [f"log.{i:06d}" for i in range(12)]
    for _ in range(3):
        starts, index, held = (sorted(rng.sample(names, 8)) for _ in range(3))
        ts = {s: dt.datetime(2026, 12, 1) + dt.timedelta(minutes=rng.randint(0, 99)) for s in names}
        got = R.recovery_readiness(spark.createDataFrame([("db", s) for s in starts], "instance string, start_segment string"),
                                   spark.createDataFrame([("db", s) for s in index * 2], "instance string, segment string"),
                                   spark.createDataFrame([("db", s, ts[s]) for s in held], "instance string, segment string, ts timestamp"))
        expected = set()
        for start in starts:
            needed = [s for s in index if s >= start]
            missing = [s for s in needed if s not in held]
            verdict = "start_not_indexed" if start not in index else "segments_missing" if missing else "ready"
            usable = [ts[s] for s in needed if not missing or s < missing[0]]
            expected.add(("db", start, verdict, len(needed), len(missing), missing[0] if missing else None,
                          max(usable) if usable and start in index else None))
        assert {tuple(r) for r in got.collect()} == expected
