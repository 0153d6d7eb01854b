"""Replication health: per-poll verdicts, unhealthy episodes, group membership and replica backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def replica_verdict(max_lag: int = 0) -> F.Column:
    """The first failing check of a status poll, else 'ok' (case-sensitive)."""
    lag = F.col("seconds_behind")
    return (F.when(F.trim(F.coalesce("source_host", F.lit(""))) == "", F.lit("no_source"))
            .when(F.col("io_running") != "Yes", F.lit("io_stopped"))
            .when(F.col("sql_running") != "Yes", F.lit("sql_stopped"))
            .when(F.col("source_host") != F.col("expected_source"), F.lit("wrong_source"))
            .when((F.trim(F.coalesce(lag, F.lit(""))) == "") | (lag == "NULL"), F.lit("lag_missing"))
            .when(~lag.rlike("^[0-9]+$"), F.lit("lag_not_numeric"))
            .when(lag.try_cast("decimal(38,0)").isNull() | (lag.try_cast("decimal(38,0)") > F.lit(max_lag)),
                  F.lit("lag_high"))
            .otherwise(F.lit("ok")))


def replica_health(status: DataFrame, max_lag: int = 0) -> DataFrame:
    """Verdict counts per replica over its poll history."""
    return status.select("host", replica_verdict(max_lag).alias("verdict")).groupBy("host", "verdict") \
        .agg(F.count("*").alias("polls"))


def lag_episodes(status: DataFrame, max_lag: int = 60) -> DataFrame:
    """Maximal runs of consecutive non-ok polls per host: start, next ok poll, polls, first verdict, worst lag.

    A running count of ok polls labels each run; one window per host orders
    the polls, and a second, tiny window over one row per run finds the next
    ok poll.
    """
    v = status.select("host", "ts", "seconds_behind", replica_verdict(max_lag).alias("verdict"))
    w = Window.partitionBy("host").orderBy("ts")
    ok = F.when(F.col("verdict") == "ok", 1).otherwise(0)
    v = v.withColumn("grp", F.sum(ok).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    bad = F.col("verdict") != "ok"
    numeric = F.when(F.col("seconds_behind").rlike("^[0-9]+$"), F.col("seconds_behind").try_cast("bigint"))
    g = v.groupBy("host", "grp").agg(
        F.count_if(bad).alias("polls"), F.min(F.when(bad, F.col("ts"))).alias("started"),
        F.min_by(F.col("verdict"), F.when(bad, F.col("ts"))).alias("verdict"),
        F.max(F.when(bad, numeric)).alias("max_lag"), F.min(F.when(~bad, F.col("ts"))).alias("ok_ts"))
    gw = Window.partitionBy("host").orderBy("grp")
    g = g.withColumn("ended", F.lead("ok_ts").over(gw))
    return g.where(F.col("polls") > 0).select("host", "started", "ended", "polls", "verdict", "max_lag")


def group_health(members: DataFrame, expected: DataFrame) -> DataFrame:
    """Per cluster and poll, the first failing membership rule, else 'ok'.

    ``members``: ``(cluster, ts, member_host, member_state, member_role)``;
    ``expected``: ``(cluster, expected_count, expected_hosts array)``.
    Rules in order: member count, a missing expected host, a member not
    ONLINE, not exactly one primary (role PRIMARY or mode R/W).
    """
    primary = F.col("member_role").isin("PRIMARY", "R/W")
    per = members.groupBy("cluster", "ts").agg(
        F.count("*").alias("members"), F.collect_set("member_host").alias("hosts"),
        F.count_if(F.col("member_state") != "ONLINE").alias("not_online"), F.count_if(primary).alias("primaries"))
    j = per.join(expected, "cluster", "left")
    missing = F.size(F.array_except(F.coalesce("expected_hosts", F.array().cast("array<string>")), F.col("hosts")))
    verdict = (F.when(F.col("members") != F.col("expected_count"), F.lit("member_count"))
               .when(missing > 0, F.lit("missing_host"))
               .when(F.col("not_online") > 0, F.lit("not_online"))
               .when(F.col("primaries") != 1, F.lit("primary_count"))
               .otherwise(F.lit("ok")))
    return j.select("cluster", "ts", "members", "primaries", verdict.alias("verdict"))


def replica_backlog(replicas: DataFrame, max_queue: int = 0) -> DataFrame:
    """Per host and poll: replicated tables that are read-only or whose queue exceeds ``max_queue`` (0 is healthy)."""
    bad = (F.col("is_readonly") == 1) | (F.col("queue_size") > max_queue)
    return replicas.groupBy("host", "ts").agg(F.count_if(bad).alias("problem_tables"),
                                              F.count("*").alias("tables"))
