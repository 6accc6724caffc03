"""Quality rules learned as a decision list.

Text statistics are computed with Spark's own functions, and a list of short,
readable rules is learned from labelled documents by sequential covering: grow a
conjunction of thresholds that singles out bad texts, prune it on texts set
aside, keep it if it is precise there, remove what it covers, and go on.  The
rules become one ordered conditional expression that Spark evaluates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.corpus import let, unused

WINDOW = 5
SAMPLE_DOCUMENTS = 6_000
MAX_CONDITIONS = 3
# Thresholds tried for each statistic.
CUTS = 24
# A rule must be right in so many of the texts set aside, and cover so many.
PRECISION = 0.9
LEAST_COVER = 3
SPACE = r"[\x20\x09-\x0D]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda word: word != "")


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more."""

    def covered(starts: Column) -> Column:
        # Each window adds the words up to the next repeated window, five at most.
        steps = F.transform(
            starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(pairs: Column) -> Column:
        """Starts of the windows whose hash a neighbour in hash order shares."""
        same = F.filter(
            pairs,
            lambda pair, i: F.coalesce(F.get(pairs, i + 1)["hash"] == pair["hash"], F.lit(False))
            | F.coalesce(F.get(pairs, i - 1)["hash"] == pair["hash"], F.lit(False)),
        )
        return F.sort_array(F.transform(same, lambda pair: pair["at"]))

    def of(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        several = let(let(pairs, repeated), covered)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(several)

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda at: F.xxhash64(*(F.get(words, at + i) for i in range(WINDOW))))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(let(hashes, of))


def statistics(text: Column) -> Column:
    """A struct of counts over the whole text; null counts as empty.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in five-word windows found twice or more;
    ``n_upper``, letters A to Z; ``n_marks``, exclamation and question marks;
    ``n_lines``, lines with a word.
    """
    text = F.coalesce(text, F.lit(""))

    def without(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")).cast("long")

    def lines(found: Column) -> Column:
        return F.struct(
            F.size(found).cast("long").alias("n"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("repeated"),
        )

    def words(found: Column) -> Column:
        return F.struct(F.size(found).cast("long").alias("n"), _repeat_words(found).cast("long").alias("repeated"))

    with_word = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words, of_lines = let(_words(text), words), let(with_word, lines)
    return let(
        F.struct(of_words.alias("words"), of_lines.alias("lines")),
        lambda found: F.struct(
            found["words"]["n"].alias("n_words"),
            without(SPACE).alias("word_chars"),
            without(r"[^#*$%&|<>]+").alias("n_symbols"),
            found["lines"]["repeated"].alias("n_dup_lines"),
            found["words"]["repeated"].alias("n_repeat_words"),
            without("[^A-Z]+").alias("n_upper"),
            without("[^!?]+").alias("n_marks"),
            found["lines"]["n"].alias("n_lines"),
        ),
    )


def measures(counts: Column) -> dict[str, Column]:
    """The figures that rules may test, from ``statistics``."""
    words, chars = F.greatest(counts["n_words"], F.lit(1)), F.greatest(counts["word_chars"], F.lit(1))
    return {
        "words": counts["n_words"].cast("double"),
        "chars_per_word": counts["word_chars"] / words,
        "symbols_per_word": counts["n_symbols"] / words,
        "upper_share": counts["n_upper"] / chars,
        "marks_per_word": counts["n_marks"] / words,
        "repeated_word_share": counts["n_repeat_words"] / words,
        "repeated_line_share": counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
    }


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    limit: float

    def holds(self, row: dict) -> bool:
        return row[self.measure] > self.limit if self.above else row[self.measure] <= self.limit

    def column(self, values: dict[str, Column]) -> Column:
        value = values[self.measure]
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.limit:g}"


Rule = tuple[Condition, ...]


def _covered(rows: list[dict], rule: Rule) -> list[dict]:
    return [row for row in rows if all(condition.holds(row) for condition in rule)]


def _precision(rows: list[dict]) -> float:
    """Share of bad texts, moved a little towards one half."""
    return (sum(row["bad"] for row in rows) + 1) / (len(rows) + 2)


def _grow(rows: list[dict], names: list[str]) -> Rule:
    """Add the condition with the highest information gain while one gains."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS and not all(row["bad"] for row in rows):
        before, best = math.log2(_precision(rows)), (0.0, None)
        for name in names:
            ordered = sorted(rows, key=lambda row, n=name: row[n])
            total = bad = 0
            all_bad = sum(row["bad"] for row in rows)
            step = max(1, len(ordered) // (CUTS * 8))
            for i, row in enumerate(ordered[:-1]):
                total, bad = total + 1, bad + row["bad"]
                if row[name] == ordered[i + 1][name] or (total % step and row["bad"] == ordered[i + 1]["bad"]):
                    continue
                limit = (row[name] + ordered[i + 1][name]) / 2
                for above, n, b in ((False, total, bad), (True, len(ordered) - total, all_bad - bad)):
                    gain = b * (math.log2((b + 1) / (n + 2)) - before)
                    if gain > best[0]:
                        best = (gain, Condition(name, above, limit))
        if best[1] is None:
            break
        rule += (best[1],)
        rows = _covered(rows, rule)
    return rule


def _prune(rows: list[dict], rule: Rule) -> Rule:
    """Drop last conditions while that doesn't hurt on texts set aside."""
    return max((rule[:size] for size in range(1, len(rule) + 1)), key=lambda r: _precision(_covered(rows, r)), default=())


def learn(rows: list[dict]) -> list[Rule]:
    """Rules for bad texts, in order.  Each row has the measures and ``bad``."""
    names = sorted(set(rows[0]) - {"bad"}) if rows else []
    grow, aside = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    rules: list[Rule] = []
    while any(row["bad"] for row in grow):
        rule = _prune(aside, _grow(grow, names))
        found = _covered(aside, rule)
        right = sum(row["bad"] for row in found)
        if not rule or right < LEAST_COVER or right < PRECISION * len(found):
            break
        rules.append(rule)
        grow = [row for row in grow if not all(c.holds(row) for c in rule)]
        aside = [row for row in aside if not all(c.holds(row) for c in rule)]
    return rules


def verdict(rules: list[Rule], counts: Column) -> Column:
    """The number of the first rule that applies, from 1; null if none does."""
    values = measures(counts)
    cases = [F.when(reduce(and_, (c.column(values) for c in rule)), i + 1) for i, rule in enumerate(rules)]
    return F.coalesce(*cases) if cases else F.lit(None).cast("int")


def train(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules from at most ``SAMPLE_DOCUMENTS`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0: bad, 1: good).  Without
    labelled texts of both kinds there are no rules.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE_DOCUMENTS)
    counted = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    counted = counted.select("doc_id", "quality", statistics(F.col("text")).alias("counts"))
    figures = [value.alias(name) for name, value in measures(F.col("counts")).items()]
    # Ids may repeat, so the texts are limited too.
    order = (F.xxhash64("doc_id"), "doc_id", "quality", "counts")
    rows = counted.orderBy(*order).limit(SAMPLE_DOCUMENTS).select((F.col("quality") == 0).alias("bad"), *figures)
    return learn([row.asDict() for row in rows.toLocalIterator()])


def judge(docs: DataFrame, rules: list[Rule], name: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``name``: the counts of ``statistics`` and
    ``rule``, the number of the first rule that calls the text bad, or null.

    Every row stays; null and empty texts have zero counts.
    """
    counts = unused(docs, "counts")
    counted = docs.withColumn(counts, statistics(F.col("text")))
    return counted.withColumn(name, F.col(counts).withField("rule", verdict(rules, F.col(counts)))).drop(counts)
