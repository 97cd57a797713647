"""Rings of devices that work with the same accounts.

Two devices are linked when they share at least three accounts, and a ring is
everything reachable over links.  Comparing all devices of an account would be
quadratic for an account that very many devices use.  Three things avoid that:

* Devices with the same accounts are one case.
* Two sets that share three accounts also share one when each leaves out its two most
  used accounts, so those are not searched.
* Of each account's devices, first all are compared with one.  Only devices
  that then still lie in different rings are compared with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.operators.alerts import MIN_ACCOUNTS
from shoppulse.operators.components import connected_components
from shoppulse.sources.intermediate import stored


def _links(pairs: DataFrame, sets: DataFrame, shared: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets share enough accounts."""
    one = sets.select(F.col("mid").alias("a"), F.col("uids").alias("a_uids"))
    other = sets.select(F.col("mid").alias("b"), F.col("uids").alias("b_uids"))
    return (pairs.where("a < b").distinct().join(one, "a").join(other, "b")
            .where(F.size(F.array_intersect("a_uids", "b_uids")) >= shared).select("a", "b"))


def account_rings(accounts: DataFrame, shared: int = MIN_ACCOUNTS) -> DataFrame:
    """mid, ring: the smallest device of each device's ring, from different ``mid, uid``."""
    per_device = accounts.groupBy("mid").agg(F.array_sort(F.collect_set("uid")).alias("uids"))
    alike = stored(per_device.groupBy("uids").agg(F.min("mid").alias("first"), F.collect_list("mid").alias("mids")), "account-sets")
    sets = alike.where(F.size("uids") >= shared).select(F.col("first").alias("mid"), "uids")
    uses = accounts.groupBy("uid").agg(F.count(F.lit(1)).alias("uses"))
    by_use = (sets.select("mid", F.explode("uids").alias("uid")).join(uses, "uid").groupBy("mid")
              .agg(F.array_sort(F.collect_list(F.struct("uses", "uid"))).alias("ranked")))
    searched = F.slice("ranked", F.lit(1), F.size("ranked") - F.lit(shared - 1))
    listed = stored(by_use.select("mid", F.explode(F.transform(searched, lambda x: x["uid"])).alias("uid")), "account-lists")

    heads = listed.groupBy("uid").agg(F.min("mid").alias("a"))
    links = stored(_links(listed.join(heads, "uid").select("a", F.col("mid").alias("b")), sets, shared), "ring-links")
    rings = connected_components(links)
    placed = listed.join(rings, listed["mid"] == rings["node"], "left").select("uid", "mid", F.coalesce("component", "mid").alias("ring"))
    one, other = placed.toDF("uid", "a", "ring_a"), placed.toDF("uid", "b", "ring_b")
    rest = _links(one.join(other, "uid").where("ring_a <> ring_b").select("a", "b"), sets, shared)
    whole = connected_components(links.union(rest))
    # Devices with fewer accounts than a link needs stay alone, even if their accounts are the same.
    members = alike.select("first", F.explode("mids").alias("mid"), (F.size("uids") >= shared).alias("linked"))
    return (members.join(whole, members["first"] == whole["node"], "left")
            .select("mid", F.when(F.col("linked"), F.coalesce("component", "first")).otherwise(F.col("mid")).alias("ring")))


def ring_report(accounts: DataFrame, orders: DataFrame, shared: int = MIN_ACCOUNTS) -> DataFrame:
    """mid, ring, devices, accounts, orders, order_amount: each device's ring and what its accounts ordered."""
    rings = stored(account_rings(accounts, shared), "rings")
    sizes = rings.groupBy("ring").agg(F.count(F.lit(1)).alias("devices"))
    spent = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"))
    used = accounts.join(rings, "mid").select("ring", "uid").distinct().join(spent, F.col("uid") == F.col("user_id"), "left")
    totals = used.groupBy("ring").agg(
        F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum("n"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("order_amount"))
    return rings.join(sizes, "ring").join(totals, "ring").select("mid", "ring", "devices", "accounts", "orders", "order_amount")
