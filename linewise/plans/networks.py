"""The networks that most requests come from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.operators.materialize import materialize

NUMBER = "(?:0|[1-9][0-9]?|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# Numbers of an address that make up a network, from the smallest networks to the largest.
IPV4_LEVELS = (4, 3, 2, 1)
IPV6_LEVELS = (8, 4, 3, 2)


def _ipv4_parts(ip: Column) -> Column:
    """The four numbers of an IPv4 address; NULL for anything else."""
    return F.when(ip.rlike(rf"\A{NUMBER}(?:\.{NUMBER}){{3}}\z"), F.transform(F.split(ip, r"\."), lambda part: part.cast("int")))


def _ipv6_parts(ip: Column) -> Column:
    """The eight numbers of an IPv6 address in any spelling; NULL for anything else,
    also for addresses with a zone or an IPv4 address inside."""
    halves = F.split(ip, "::")
    given = [F.when(half == "", F.array().cast("array<string>")).otherwise(F.split(half, ":")) for half in (halves[0], F.get(halves, 1))]
    left, right = given[0], F.coalesce(given[1], F.array().cast("array<string>"))
    missing = 8 - F.size(left) - F.size(right)
    is_whole = F.when(F.size(halves) == 1, missing == 0).otherwise((F.size(halves) == 2) & (missing > 0))
    parts = F.concat(left, F.array_repeat(F.lit("0"), F.greatest(missing, F.lit(0))), right)
    is_valid = is_whole & F.forall(parts, lambda part: part.rlike(r"\A[0-9a-fA-F]{1,4}\z"))
    return F.when(is_valid, F.transform(parts, lambda part: F.conv(part, 16, 10).cast("int")))


def _cidr(parts: Column) -> Column:
    """A network in its usual notation; in IPv6 the longest run of zeros is left out."""
    zeros = F.array_repeat(F.lit(0), 8 - F.size(parts))
    text = F.array_join(F.transform(F.concat(parts, zeros), lambda part: F.lower(F.hex(part))), ":")
    short = text
    for run in range(2, 9):
        pattern = rf"\A(.*?)(?:^|:)0(?::0){{{run - 1}}}(?::|$)(.*)\z"
        short = F.when(text.rlike(pattern), F.regexp_replace(text, pattern, "$1::$2")).otherwise(short)
    return F.concat(short, F.lit("/"), (16 * F.size(parts)).cast("string"))


def _ipv4_cidr(parts: Column) -> Column:
    zeros = F.array_repeat(F.lit(0), 4 - F.size(parts))
    return F.concat(F.array_join(F.concat(parts, zeros).cast("array<string>"), "."), F.lit("/"), (8 * F.size(parts)).cast("string"))


def heavy_networks(requests: DataFrame, percent: int = 1) -> DataFrame:
    """``network, requests, own_requests`` of every network with at least ``percent``
    percent of the requests outside the heavy networks within it.

    Clients are counted first; each level then adds up the level below, so a busy
    network is a few rows however many requests it sends.  Host names are left out.
    """
    ip = F.col("ip")
    clients = requests.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    clients = clients.select(_ipv4_parts(ip).alias("ipv4"), _ipv6_parts(ip).alias("ipv6"), "requests")
    clients = materialize(clients.where("ipv4 IS NOT NULL OR ipv6 IS NOT NULL"), "clients")
    total = clients.agg(F.sum("requests")).first()[0] or 0
    found = []
    for family, levels, cidr in (("ipv4", IPV4_LEVELS, _ipv4_cidr), ("ipv6", IPV6_LEVELS, _cidr)):
        level = clients.where(F.col(family).isNotNull()).select(F.col(family).alias("parts"), "requests", F.col("requests").alias("own"))
        for size in levels:
            sums = level.groupBy(F.slice("parts", 1, size).alias("parts")).agg(F.sum("requests").alias("requests"), F.sum("own").alias("own"))
            level = materialize(sums.withColumn("heavy", 100 * F.col("own") >= percent * total), "networks")
            found.append(level.where("heavy").select(cidr(F.col("parts")).alias("network"), "requests", F.col("own").alias("own_requests")))
            # What a heavy network sends doesn't count for those around it.
            level = level.withColumn("own", F.when(F.col("heavy"), 0).otherwise(F.col("own")))
    return reduce(DataFrame.union, found)
