"""Change-log jobs over the binlog event headers and decoded row changes of a tables folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from opslens.functions.gtid import parse_gtid_sets
from opslens.operators import changelog as L
from opslens.operators.versions import key_history
from opslens.sources.tables import read_table

ACCOUNT_KEYS = ["account_id"]


def _events(spark, tables_dir):
    return read_table(spark, tables_dir, "binlog_events")


def _changes(spark, tables_dir):
    return read_table(spark, tables_dir, "row_changes")


def segment_catalog(spark, tables_dir):
    return L.segment_catalog(_events(spark, tables_dir))


SEGMENT_CATALOG_SQL = """
SELECT instance, segment, count(*) AS events, count(*) FILTER (WHERE event_type = 33) AS gtid_events,
       CAST(sum(event_size) AS BIGINT) AS bytes, min(ts) AS first_ts, max(ts) AS last_ts,
       bool_or(event_type = 4) AS closed
FROM binlog_events GROUP BY 1, 2
"""


def gtid_executed(spark, tables_dir):
    return L.gtid_executed(_events(spark, tables_dir))


GTID_EXECUTED_SQL = """
WITH p AS (SELECT DISTINCT instance, lower(source_uuid) AS source_uuid, gno FROM binlog_events
           WHERE event_type = 33 AND source_uuid IS NOT NULL AND gno IS NOT NULL),
g AS (SELECT *, gno - row_number() OVER (PARTITION BY instance, source_uuid ORDER BY gno) AS grp FROM p)
SELECT instance, source_uuid, min(gno) AS lo, max(gno) AS hi FROM g GROUP BY instance, source_uuid, grp
"""


def gtid_holes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in each instance's executed GTID set below its highest transaction, per source."""
    return L.gtid_holes(_events(spark, tables_dir))


GTID_HOLES_SQL = """
WITH p AS (SELECT DISTINCT instance, lower(source_uuid) AS source_uuid, gno FROM binlog_events
           WHERE event_type = 33 AND source_uuid IS NOT NULL AND gno IS NOT NULL),
m AS (SELECT instance, source_uuid, max(gno) AS top FROM p GROUP BY 1, 2),
a AS (SELECT m.instance, m.source_uuid, g.n FROM m, generate_series(1, m.top) AS g(n)),
h AS (SELECT a.* FROM a ANTI JOIN p ON a.instance = p.instance AND a.source_uuid = p.source_uuid AND a.n = p.gno),
i AS (SELECT *, n - row_number() OVER (PARTITION BY instance, source_uuid ORDER BY n) AS grp FROM h)
SELECT instance, source_uuid, CAST(min(n) AS BIGINT) AS lo, CAST(max(n) AS BIGINT) AS hi FROM i
GROUP BY instance, source_uuid, grp
"""


def undecoded_transactions(spark, tables_dir):
    return L.undecoded_transactions(_events(spark, tables_dir), _changes(spark, tables_dir))


UNDECODED_TRANSACTIONS_SQL = """
WITH p AS (SELECT DISTINCT instance, lower(source_uuid) AS source_uuid, gno FROM binlog_events
           WHERE event_type = 33 AND source_uuid IS NOT NULL AND gno IS NOT NULL
           EXCEPT SELECT DISTINCT instance, lower(source_uuid), gno FROM row_changes
                  WHERE source_uuid IS NOT NULL AND gno IS NOT NULL),
g AS (SELECT *, gno - row_number() OVER (PARTITION BY instance, source_uuid ORDER BY gno) AS grp FROM p)
SELECT instance, source_uuid, min(gno) AS lo, max(gno) AS hi FROM g GROUP BY instance, source_uuid, grp
"""


def changes_within_log(spark, tables_dir):
    return L.changes_within_log(_events(spark, tables_dir), _changes(spark, tables_dir))


CHANGES_WITHIN_LOG_SQL = """
WITH c AS (SELECT DISTINCT instance, lower(source_uuid) AS source_uuid, gno FROM row_changes
           WHERE source_uuid IS NOT NULL AND gno IS NOT NULL),
p AS (SELECT DISTINCT instance, lower(source_uuid) AS source_uuid, gno FROM binlog_events
           WHERE event_type = 33 AND source_uuid IS NOT NULL AND gno IS NOT NULL),
m AS (SELECT instance, count(*) AS missing FROM (SELECT * FROM c EXCEPT SELECT * FROM p) GROUP BY instance)
SELECT i.instance, coalesce(m.missing, 0) = 0 AS contained, coalesce(m.missing, 0) AS missing
FROM (SELECT DISTINCT instance FROM c) i LEFT JOIN m USING (instance)
"""


def gtid_at_time(spark, tables_dir):
    ev = _events(spark, tables_dir)
    return L.gtid_at_time(ev, L.midpoint_targets(ev)).drop("pos")


def account_table_as_of(spark, tables_dir):
    ev = _events(spark, tables_dir)
    cut = L.gtid_at_time(ev, L.midpoint_targets(ev)).select("instance", "segment", "pos")
    return L.table_as_of(_changes(spark, tables_dir), ACCOUNT_KEYS, cut=cut, events=ev)


EXPIRE_AS_OF = dt.datetime(2027, 1, 5, tzinfo=dt.timezone.utc)


def expire_segments(spark, tables_dir):
    return L.expire_segments(_events(spark, tables_dir), 7, EXPIRE_AS_OF)


EXPIRE_SEGMENTS_SQL = """
WITH s AS (SELECT instance, segment,
                  CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-05 00:00:00+00') - epoch_us(max(ts))) / 86400000000.0) AS INTEGER) AS age_days
           FROM binlog_events GROUP BY 1, 2)
SELECT * FROM s WHERE age_days <= 7
"""


def _parsed_polls(spark, tables_dir):
    polls = read_table(spark, tables_dir, "replica_gtid_sets").distinct()
    return polls, parse_gtid_sets(polls, "gtid_executed", L.POLL)


def replica_missing_transactions(spark, tables_dir):
    """What each replica lacked of its source's transactions at each poll."""
    return L.replica_missing_transactions(*_parsed_polls(spark, tables_dir), _events(spark, tables_dir))


def malformed_gtid_polls(spark, tables_dir):
    """Polls whose executed set is no valid set text, and why: they cannot be compared."""
    return _parsed_polls(spark, tables_dir)[1].where("reason <> 'empty'").select(*L.POLL, "reason")


# Every transaction of the source up to the poll that lies in none of the replica's ranges, then joined to ranges.
REPLICA_MISSING_TRANSACTIONS_SQL = r"""
WITH p AS (SELECT DISTINCT replica, source, ts, lower(regexp_replace(gtid_executed, '\s+', '', 'g')) AS t FROM replica_gtid_sets),
ok AS (SELECT * FROM p WHERE t = '' OR regexp_full_match(t, '[0-9a-f-]{36}(:[0-9]+(-[0-9]+)?)+(,[0-9a-f-]{36}(:[0-9]+(-[0-9]+)?)+)*')),
s AS (SELECT replica, source, ts, unnest(string_split(t, ',')) AS part FROM ok WHERE t <> ''),
r AS (SELECT replica, source, ts, split_part(part, ':', 1) AS u, unnest(string_split(part, ':')[2:]) AS x FROM s),
iv AS (SELECT replica, source, ts, u, CAST(split_part(x, '-', 1) AS BIGINT) AS lo,
              CAST(CASE WHEN contains(x, '-') THEN split_part(x, '-', 2) ELSE x END AS BIGINT) AS hi FROM r),
e AS (SELECT instance, lower(source_uuid) AS u, gno, min(ts) AS ets FROM binlog_events
      WHERE event_type = 33 AND source_uuid IS NOT NULL AND gno IS NOT NULL GROUP BY ALL),
m AS (SELECT ok.replica, ok.ts, ok.source, e.u, e.gno FROM ok JOIN e ON e.instance = ok.source AND e.ets <= ok.ts
      WHERE NOT EXISTS (SELECT 1 FROM iv WHERE iv.replica = ok.replica AND iv.ts = ok.ts AND iv.source = ok.source AND iv.u = e.u
                        AND e.gno BETWEEN iv.lo AND iv.hi)),
g AS (SELECT *, gno - row_number() OVER (PARTITION BY replica, ts, source, u ORDER BY gno) AS grp FROM m)
SELECT replica, ts, source, u AS source_uuid, min(gno) AS lo, max(gno) AS hi FROM g GROUP BY replica, ts, source, u, grp
"""


def failover_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which replica to promote had a source failed, minute by minute, and how many transactions that would have lost."""
    return L.failover_loss(*_parsed_polls(spark, tables_dir), _events(spark, tables_dir))


FAILOVER_LOSS_SQL = rf"""
WITH m AS (SELECT replica, source, ts, CAST(sum(hi - lo + 1) AS BIGINT) AS loss FROM ({REPLICA_MISSING_TRANSACTIONS_SQL}) GROUP BY ALL),
p AS (SELECT DISTINCT replica, source, ts, lower(regexp_replace(gtid_executed, '\s+', '', 'g')) AS t FROM replica_gtid_sets),
l AS (SELECT replica, source, date_trunc('minute', ts) AS minute, max(ts) AS ts FROM p
      WHERE t = '' OR regexp_full_match(t, '[0-9a-f-]{{36}}(:[0-9]+(-[0-9]+)?)+(,[0-9a-f-]{{36}}(:[0-9]+(-[0-9]+)?)+)*') GROUP BY ALL),
c AS (SELECT l.source, minute, l.replica, coalesce(loss, 0) AS loss FROM l LEFT JOIN m USING (replica, source, ts)),
r AS (SELECT *, row_number() OVER (PARTITION BY source, minute ORDER BY loss, replica) AS r, count(*) OVER (PARTITION BY source, minute) AS n FROM c)
SELECT source, minute, replica, loss AS lost_transactions, n AS candidates FROM r WHERE r = 1
"""


def account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every account: when it held, and which transaction wrote it."""
    return key_history(_changes(spark, tables_dir), ACCOUNT_KEYS)


ACCOUNT_HISTORY_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY instance, source_uuid, gno, account_id ORDER BY segment DESC, pos DESC, row_no DESC) AS r
           FROM (SELECT DISTINCT * FROM row_changes)),
v AS (SELECT *, lead(ts) OVER w AS valid_to, lead(op) OVER w AS next_op, count(*) FILTER (WHERE op <> 'delete') OVER w AS version
      FROM c WHERE r = 1 WINDOW w AS (PARTITION BY instance, account_id ORDER BY segment, pos, row_no))
SELECT instance, account_id, version, source_uuid, gno, balance, status, email, updated_at, ts AS valid_from, valid_to,
       coalesce(next_op = 'delete', false) AS deleted FROM v WHERE op <> 'delete'
"""
