"""Visits to shops: what people did, in which order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VISIT = ["session_id", "shop_id"]
STEPS = ("view", "add_cart", "checkout", "pay_success")


def session_funnel(actions: DataFrame) -> DataFrame:
    """Per day and shop, how many visits went from view to cart to checkout to payment in that order.

    A visit is a session's actions in one shop and counts on the day of its
    first view.  It reaches a step if it has one action of every step so far
    whose times never fall; equal times are in order.

    The earliest cart after the first view leaves most room for what follows,
    and a payment is in order if some checkout lies between that cart and the
    last payment.  Each step is thus a minimum or maximum per visit, which is
    reduced before the shuffle, so a session with very many actions needs no
    task of its own.
    """
    view, cart, checkout, pay = STEPS

    def time_of(step: str):
        return F.when(F.col("event_type") == step, F.col("event_ts"))

    def later(step: str, visits: DataFrame, since: str) -> DataFrame:
        """The actions of one step that a visit did at or after a time of its own."""
        return actions.where(F.col("event_type") == step).select(*VISIT, "event_ts").join(visits, VISIT).where(F.col("event_ts") >= F.col(since))

    viewed = actions.where(F.col("event_type").isin(view, pay)).groupBy(*VISIT).agg(
        F.min(F.when(F.col("event_type") == view, F.col("event_date"))).alias("dt"), F.min(time_of(view)).alias("first_view"),
        F.max(time_of(pay)).alias("last_payment")).where("first_view IS NOT NULL")
    carted = later(cart, viewed, "first_view").groupBy(*VISIT, "dt", "last_payment").agg(F.min("event_ts").alias("first_cart"))
    checked_out = later(checkout, carted, "first_cart").groupBy(*VISIT, "dt").agg(
        F.coalesce(F.max(F.col("event_ts") <= F.col("last_payment")), F.lit(False)).alias("paid"))

    def counted(visits: DataFrame, **reached) -> DataFrame:
        flags = {"viewed": F.lit(0), "carted": F.lit(0), "checked_out": F.lit(0), "paid": F.lit(0)} | reached
        return visits.select("dt", "shop_id", *(flag.cast("long").alias(name) for name, flag in flags.items()))

    steps = counted(viewed, viewed=F.lit(1)).unionByName(counted(carted, carted=F.lit(1))) \
        .unionByName(counted(checked_out, checked_out=F.lit(1), paid=F.col("paid")))
    return steps.groupBy("dt", "shop_id").agg(*(F.sum(c).alias(c) for c in ("viewed", "carted", "checked_out", "paid")))
