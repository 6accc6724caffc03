"""The log report as lines of text, in French."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.operators.ordering import with_positions
from linewise.operators.topk import top_k
from linewise.plans import weblog


def two_decimals(part: Column, whole: Column) -> Column:
    """``part / whole`` of whole numbers as text with two decimals, rounded half up
    from the exact ratio; 0.00 when ``whole`` is 0."""
    part, whole = part.cast("decimal(30,0)"), F.nullif(whole.cast("decimal(19,0)"), F.lit(0))
    # ``div`` gives a BIGINT, which holds the units of any ratio here but not their hundredths.
    units = F.call_function("div", part, whole).cast("decimal(20,0)")
    hundredths = F.call_function("div", (part % whole) * 200 + whole, whole * 2)
    units = units + F.when(hundredths == 100, 1).otherwise(0)
    text = F.concat(units.cast("string"), F.lit("."), F.lpad((hundredths % 100).cast("string"), 2, "0"))
    return F.coalesce(text, F.lit("0.00"))


def report_lines(requests: DataFrame, k: int = 5) -> DataFrame:
    """``line_no, value``: figures, busiest clients and resources, statuses, sizes
    and methods, with an empty line between the parts."""
    counts = weblog.report_counts(requests)
    whole = weblog.whole_counts(counts)
    n = F.col("requests")

    def part(number: int, rows: DataFrame, *text: Column | str, order: Column = F.lit(0), name: Column = F.lit("")) -> DataFrame:
        value = F.concat(*(F.lit(t) if isinstance(t, str) else t.cast("string") for t in text))
        return rows.select(F.lit(number).alias("part"), order.cast("int").alias("order"), name.alias("name"), value.alias("value"))

    def ranked(number: int, key: str) -> DataFrame:
        best = top_k(weblog.counts_by(counts, key), [F.desc("requests"), F.asc(key)], k)
        return part(number, best, F.col("rank"), ". ", F.col(key), " : ", n, " requêtes", order=F.col("rank"))

    statuses = weblog.counts_by(counts, "status").withColumn("whole", F.sum("requests").over(Window.partitionBy()))
    percent = two_decimals(n * 100, F.col("whole"))
    parts = [
        part(1, whole, "Nombre total de requêtes : ", n),
        part(2, whole, "Nombre total d'erreurs (code >= 400) : ", F.col("errors")),
        part(3, whole, "Pourcentage d'erreurs : ", two_decimals(F.col("errors") * 100, n), "%"),
        ranked(5, "ip"),
        ranked(7, "resource"),
        part(9, statuses, "Code ", F.col("status"), " : ", n, " requêtes (", percent, "%)", order=F.col("status")),
        part(11, whole, "Taille totale des réponses : ", F.col("bytes"), " octets"),
        part(12, whole, "Taille moyenne des réponses : ", two_decimals(F.col("bytes"), F.col("sizes")), " octets"),
        part(14, whole, "Répartition par méthode HTTP :"),
        part(15, weblog.counts_by(counts, "method"), "  ", F.col("method"), " : ", n, " requêtes", name=F.col("method")),
    ]
    lines = part(4, whole, "")
    for more in [*parts, *(part(number, whole, "") for number in (6, 8, 10, 13))]:
        lines = lines.unionByName(more)
    numbered = with_positions(lines, [F.asc("part"), F.asc("order"), F.asc("name")], "line_no")
    return numbered.select("line_no", "value")
