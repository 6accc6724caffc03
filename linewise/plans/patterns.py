"""Summing up many lines as the few patterns that they follow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.operators.materialize import materialize
from linewise.sources import storage

ANY = "*"


def _lookup(numbers: dict[str, int], key: Column) -> Column:
    """The number of ``key``, NULL if it has none."""
    pairs = [F.lit(value) for pair in numbers.items() for value in pair]
    return F.element_at(F.create_map(*pairs), key) if pairs else F.lit(None).cast("int")


def line_patterns(lines: DataFrame, percent: int = 1) -> DataFrame:
    """``pattern, rows, servers, first_received, last_received, example``.

    Digits are read as ``#`` and lines are cut at single spaces.  From the first token
    on, a group of lines divides by the tokens that at least ``percent`` percent of all
    lines have there; the rest share the branch ``*``, which ends when it has fewer.

    Equal lines of a server are counted first.  Each place is then one pass over the
    lines whose group still divides.  A dividing group has that share of the lines, so
    there are at most ``100 / percent`` at a time, and the driver holds their tokens.
    """
    spark = lines.sparkSession
    tokens = F.split(F.regexp_replace("value", "[0-9]+", "#"), " ")
    level = lines.groupBy(tokens.alias("tokens"), "server").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min("value").alias("example"),
    )
    level = materialize(level.withColumn("group", F.lit(0)), "line-forms")
    schema = level.schema
    total = level.agg(F.sum("n")).first()[0] or 0
    folder = storage.fresh_path(spark, "line-patterns")
    # The tokens of each group, by its number; groups that no longer divide; their lines.
    patterns: list[list[str]] = [[]]
    whole: dict[int, str] = {}
    written: list[str] = []
    dividing = [0] if total else []
    place = 0
    while dividing:
        level = level.withColumn("_token", F.get("tokens", F.lit(place)))
        counts = level.groupBy("group", "_token").agg(F.sum("n").alias("n"))
        has_branch = F.col("_token").isNull() | ((100 * F.col("n") >= percent * total) & (F.col("_token") != ANY))
        branch = F.when(has_branch, F.col("_token")).otherwise(ANY)
        known = len(whole)
        named, others, dividing = {}, {}, []
        for group, token, n in counts.groupBy("group", branch).agg(F.sum("n")).collect():
            if token is None:
                whole[group] = " ".join(patterns[group])
                continue
            number = len(patterns)
            patterns.append([*patterns[group], token])
            if token == ANY:
                others[str(group)] = number
            else:
                named[f"{group} {token}"] = number
            if token == ANY and 100 * n < percent * total:
                whole[number] = " ".join(patterns[number])
            else:
                dividing.append(number)
        group = F.col("group").cast("string")
        following = F.coalesce(_lookup(named, F.concat_ws(" ", group, "_token")), _lookup(others, group))
        level = level.withColumn("group", F.when(F.col("_token").isNull(), F.col("group")).otherwise(following)).drop("_token")
        path = f"{folder}/{place}"
        level.withColumn("divides", F.col("group").isin(dividing)).write.partitionBy("divides").parquet(path)
        if len(whole) > known:
            written.append(f"{path}/divides=false")
        if dividing:
            level = spark.read.schema(schema).parquet(f"{path}/divides=true")
        place += 1
    rows = spark.read.schema(schema).parquet(*written) if written else level
    names = spark.createDataFrame([*whole.items()], "group INT, pattern STRING")
    return rows.join(names, "group").groupBy("pattern").agg(
        F.sum("n").alias("rows"),
        F.count_distinct("server").alias("servers"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        F.min("example").alias("example"),
    )
