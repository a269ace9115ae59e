"""Attack rings: addresses and accounts that bursts of failed logins connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.logins import burst_accounts
from tidemark.session import checkpoint_root


def connected(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """ip, ring of every address in ``links`` (ip, user_id); ``ring`` is the smallest address it reaches.

    In each round every address hears the smallest ring among the addresses that share an
    account with it, and then takes over the ring of that ring, which halves the distance
    to the smallest. Both are minimums that combine before the shuffle, so a busy address
    or account is no group of its own. ``links`` is read in every round; rounds settle in the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    rings = links.select("ip", F.col("ip").alias("ring")).distinct()
    for _ in range(max_rounds):
        heard = (links.join(_account_rings(links, rings), "user_id").groupBy("ip").agg(F.min("ring").alias("heard")))
        lower = rings.withColumnRenamed("ring", "was").join(heard, "ip").select("ip", "was", F.least("was", "heard").alias("via"))
        onward = lower.select(F.col("ip").alias("via"), F.col("via").alias("ring"))
        new = lower.join(onward, "via").select("ip", "ring", "was").checkpoint()
        rings = new.select("ip", "ring")
        if new.where("ring != was").isEmpty():
            return rings
    raise RuntimeError(f"rings did not settle in {max_rounds} rounds")


def _account_rings(links: DataFrame, rings: DataFrame) -> DataFrame:
    return links.join(rings, "ip").groupBy("user_id").agg(F.min("ring").alias("ring"))


def login_attack_rings(logins: DataFrame, span: str = "2 seconds", min_failures: int = 2) -> DataFrame:
    """One row per member of a ring: kind, member, ring, addresses, accounts.

    An address is linked to the accounts whose failures its reported bursts hold. ``ring``
    is the ring's smallest address; ``addresses`` and ``accounts`` count its members.
    """
    checkpoint_root(logins.sparkSession)
    links = burst_accounts(logins, span, min_failures).checkpoint()
    rings = connected(links)
    members = rings.select(F.lit("address").alias("kind"), F.col("ip").alias("member"), "ring").unionByName(
        _account_rings(links, rings).select(F.lit("account").alias("kind"), F.col("user_id").cast("string").alias("member"), "ring"))
    sizes = members.groupBy("ring").agg(F.count_if(F.col("kind") == "address").alias("addresses"),
                                        F.count_if(F.col("kind") == "account").alias("accounts"))
    return members.join(sizes, "ring").select("kind", "member", "ring", "addresses", "accounts")
