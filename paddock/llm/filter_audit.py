"""What each of several document filters removes, in every order and on its own account.

A document only matters by the set of filters that it fails, so documents are counted by
that set first.  From the counts follows, for every coalition of filters, how many
documents it removes.  A filter applied after others removes the difference between two
coalitions.  Its fair share over all orders, the Shapley value, is the least squares fit
of one number for each filter to the removals of all coalitions, weighted by the Shapley
kernel and bound to add up to what all filters remove.  The normal equations are solved
in fractions, so the shares are exact.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.rows import table

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Letters of the filters, in the order of their bits. E is judged across documents.
FILTERS = "ABCDE"

COUNTS = ["removed", "good", "toxic"]


def text_failures(text: Column, words: Column) -> Column:
    """The filters A to D that a text fails, one bit each.

    A: under 200 words. B: less than half of the words are distinct. C: over 2 % capital
    letters. D: holds one of ``#$%&*|``.
    """
    failures = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")).cast("bigint") > 2 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` (their source), the filters in ``fails``, and the labels good and toxic.

    Filter E fails a text that equals the text of any smaller doc_id.  A null text counts
    as empty and a null source as the empty string.  A document without a doc_id is never
    compared, and rows that share the smallest doc_id of a text all pass.  A document is
    good or toxic if any of its labels says so.  Copies are counted in their groups
    before the groups of one text meet, so a text with very many copies is few rows.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text")).select(
        "doc_id", "part", "text", F.array_remove(F.split("text", WHITE_SPACE), "").alias("words")).select(
        "doc_id", "part", text_failures(F.col("text"), F.col("words")).alias("fails"),
        F.unhex(F.sha2("text", 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = judged.join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])
    kinds = ["digest", "part", "fails", "good", "toxic"]
    rows = judged.groupBy("doc_id", *kinds).agg(F.count("*").alias("n"))
    least = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))
    groups = rows.groupBy(*kinds).agg(F.sum("n").alias("n"), least.alias("least"),
                                      F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("without_id"))
    first = groups.groupBy("digest").agg(F.min("least.doc_id").alias("first"))
    own = F.when(F.col("least.doc_id") == F.col("first"), F.col("least.n")).otherwise(0)
    passed = groups.join(first, "digest").withColumn("pass", F.col("without_id") + own)
    copies = F.struct((F.col("fails") + (1 << FILTERS.index("E"))).alias("fails"), (F.col("n") - F.col("pass")).alias("n"))
    split = passed.select("part", "good", "toxic", F.inline(F.array(F.struct("fails", F.col("pass").alias("n")), copies)))
    return split.where("n > 0").groupBy("part", "fails", "good", "toxic").agg(F.sum("n").alias("n"))


def shapley_weights(filters: int) -> list[list[int]]:
    """For each filter, a whole number for each coalition's removals, whose sum is its removals over all orders.

    The constrained normal equations are solved once for a removal of one document by
    each coalition in turn, which gives the solution for any removals.
    """
    whole = (1 << filters) - 1
    holds = [[coalition >> i & 1 for i in range(filters)] for coalition in range(whole + 1)]
    kernel = [Fraction(0)] * (whole + 1)
    for coalition in range(1, whole):
        size = sum(holds[coalition])
        kernel[coalition] = Fraction(filters - 1, math.comb(filters, size) * size * (filters - size))
    rows = []
    for i in range(filters):
        left = [sum((k * h[i] * h[j] for k, h in zip(kernel, holds, strict=True)), Fraction(0)) for j in range(filters)]
        rows.append([*left, Fraction(1), *(k * h[i] for k, h in zip(kernel, holds, strict=True))])
    rows.append([*[Fraction(1)] * filters, Fraction(0), *(Fraction(c == whole) for c in range(whole + 1))])
    for i in range(filters + 1):
        pivot = next(r for r in range(i, filters + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(filters + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i], strict=True)]
    return [[int(x * math.factorial(filters)) for x in row[filters + 1:]] for row in rows[:filters]]


def audit(counts: DataFrame) -> DataFrame:
    """Every step of every order of the filters, for each part of ``counts``.

    ``counts`` holds documents ``n`` by ``part``, ``fails``, ``good`` and ``toxic``, as
    ``failure_counts`` returns them.  Columns: part, filter_order, step, and the
    documents kept after the step, removed by it, redundant (failing its filter but
    removed before), unique_fails (failing no other filter), good_lost, toxic_lost, and
    shapley, its filter's removals summed over all orders.  No documents, no rows.
    """
    whole = (1 << len(FILTERS)) - 1
    hit = F.col("fails").bitwiseAND(F.col("coalition")) != 0
    tried = counts.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(whole))))
    removals = tried.groupBy("part", "coalition").agg(
        F.sum("n").alias("all"), F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("removed"),
        *(F.sum(F.when(hit & F.col(c), F.col("n")).otherwise(0)).alias(c) for c in COUNTS[1:]))
    # One entry for each coalition, in the order of their numbers.
    tabled = removals.groupBy("part").agg(F.first("all").alias("all"), F.array_sort(
        F.collect_list(F.struct("coalition", *COUNTS))).alias("by"))

    def removed(coalition, what: str = "removed") -> Column:
        return F.col("by")[coalition][what]

    shares = F.array(*(sum((removed(c) * w for c, w in enumerate(weights) if w), F.lit(0).cast("bigint"))
                       for weights in shapley_weights(len(FILTERS))))
    orders = F.explode(F.lit(["".join(o) for o in permutations(FILTERS)]))
    steps = tabled.withColumns({"shares": shares, "filter_order": orders}).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))).withColumn(
        "place", F.instr(F.lit(FILTERS), F.substring(F.col("filter_order"), F.col("step"), F.lit(1))) - 1)
    after = sum((F.when(F.instr("filter_order", f) <= F.col("step"), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))
    own = F.element_at(F.array(*(F.lit(1 << i) for i in range(len(FILTERS)))), F.col("place") + 1)
    steps = steps.withColumns({"after": after, "own": own}).withColumn("before", F.col("after") - F.col("own"))
    here = {c: removed(F.col("after"), c) - removed(F.col("before"), c) for c in COUNTS}
    return steps.select(
        "part", "filter_order", "step",
        (F.col("all") - removed(F.col("after"))).alias("kept"),
        here["removed"].alias("removed"),
        (removed(F.col("own")) - here["removed"]).alias("redundant"),
        (removed(whole) - removed(F.lit(whole) - F.col("own"))).alias("unique_fails"),
        here["good"].alias("good_lost"), here["toxic"].alias("toxic_lost"),
        F.col("shares")[F.col("place")].alias("shapley"))


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of the five filters over all documents, for each source."""
    return audit(failure_counts(table(spark, base_dir, "documents"), table(spark, base_dir, "labels")))
