"""Replication health jobs over the replica status polls of a tables folder."""

from __future__ import annotations

from opslens.operators import health as H
from opslens.sources.tables import read_table


def replica_health(spark, tables_dir):
    return H.replica_health(read_table(spark, tables_dir, "replica_status"), max_lag=0)


REPLICA_HEALTH_SQL = """
WITH v AS (SELECT host, CASE
    WHEN trim(coalesce(source_host, '')) = '' THEN 'no_source'
    WHEN io_running <> 'Yes' THEN 'io_stopped'
    WHEN sql_running <> 'Yes' THEN 'sql_stopped'
    WHEN source_host <> expected_source THEN 'wrong_source'
    WHEN trim(coalesce(seconds_behind, '')) = '' OR seconds_behind = 'NULL' THEN 'lag_missing'
    WHEN NOT regexp_matches(seconds_behind, '^[0-9]+$') THEN 'lag_not_numeric'
    WHEN CAST(seconds_behind AS DECIMAL(38,0)) > 0 THEN 'lag_high'
    ELSE 'ok' END AS verdict FROM replica_status)
SELECT host, verdict, count(*) AS polls FROM v GROUP BY 1, 2
"""


def lag_episodes(spark, tables_dir):
    return H.lag_episodes(read_table(spark, tables_dir, "replica_status"), max_lag=60)


LAG_EPISODES_SQL = """
WITH v AS (SELECT host, ts, seconds_behind, CASE
    WHEN trim(coalesce(source_host, '')) = '' THEN 'no_source'
    WHEN io_running <> 'Yes' THEN 'io_stopped'
    WHEN sql_running <> 'Yes' THEN 'sql_stopped'
    WHEN source_host <> expected_source THEN 'wrong_source'
    WHEN trim(coalesce(seconds_behind, '')) = '' OR seconds_behind = 'NULL' THEN 'lag_missing'
    WHEN NOT regexp_matches(seconds_behind, '^[0-9]+$') THEN 'lag_not_numeric'
    WHEN CAST(seconds_behind AS DECIMAL(38,0)) > 60 THEN 'lag_high'
    ELSE 'ok' END AS verdict FROM replica_status),
g AS (SELECT *, sum(CASE WHEN verdict = 'ok' THEN 1 ELSE 0 END) OVER (PARTITION BY host ORDER BY ts) AS grp FROM v),
r AS (SELECT host, grp, count(*) FILTER (WHERE verdict <> 'ok') AS polls, min(ts) FILTER (WHERE verdict <> 'ok') AS started,
             arg_min(verdict, ts) FILTER (WHERE verdict <> 'ok') AS verdict,
             max(CASE WHEN regexp_matches(seconds_behind, '^[0-9]+$') THEN CAST(seconds_behind AS BIGINT) END)
                 FILTER (WHERE verdict <> 'ok') AS max_lag,
             min(ts) FILTER (WHERE verdict = 'ok') AS ok_ts FROM g GROUP BY 1, 2)
SELECT host, started, lead(ok_ts) OVER (PARTITION BY host ORDER BY grp) AS ended, polls, verdict, max_lag
FROM r QUALIFY polls > 0
"""
