"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, how often the mix takes it. Of all rates that give
each source its target of words, those are wanted whose distribution of words
is nearest to the corpus's own in relative entropy. They are exponential tilts:
a document's rate is exp(sum of one multiplier for each constraint it counts
towards), cut off at the largest allowed rate. The multipliers solve a convex
dual problem, found by Newton iterations over the sums of words.

Rates become whole copies in two steps. Documents of one size are
interchangeable, so each size gets its number of extra copies by cumulative
rounding from long texts to short ones, and what is still missing or too much
is made up in ever smaller documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.work_tables import written

WORD = r"[^\x20\x09-\x0D]+"
# Newton steps between two looks at the error, and the relative error at which they end.
STEPS = 8
TOLERANCE = 1e-9
MAX_ROUNDS = 100
# Documents of one size that are numbered in one task.
PART_ROWS = 50_000


def weighted_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: all words shared among the sources by weight.

    Sources take the weights in turn, in the order of their names, null last. A
    target stops at ``most`` times its source's size, and the others share what
    it leaves by their weights. The table holds one row a source and is sorted
    in one task.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights))).cast("int") + 1)
    weighted = sizes.select("source", "source_size", weight.alias("weight")).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    # The sources that reach their limit are those first in this order.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    share = F.when(F.col("limit") >= F.col("weight") * level, level)
    # The first source below its limit sets the share of one weight for all after it.
    level = F.first("share", ignorenulls=True).over(whole)
    return weighted.withColumn("share", share).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("weight") * level, F.col("limit"))).alias("target")
    )


def balanced_rates(cells: DataFrame, constraints: Sequence[str], most: float = 3) -> DataFrame:
    """``cells`` with ``rate``, so that each constraint's words come to its target.

    A cell holds ``words`` of documents that are alike in all constraint columns.
    For each such column c, ``target_c`` is the number of words that the cells of
    the same value shall give together. A step of Newton's method changes the
    multipliers of one column's values, which don't share cells, while the other
    columns' stay. Targets that no rates of at most ``most`` can meet together
    are an error.
    """
    tilts = {name: f"tilt_{name}" for name in constraints}
    state = cells.select("*", *[F.lit(0.0).alias(tilt) for tilt in tilts.values()])
    tilted = sum((F.col(tilt) for tilt in tilts.values()), F.lit(0.0))
    rate = F.least(F.exp(tilted), F.lit(float(most)))
    for _ in range(MAX_ROUNDS):
        for _ in range(STEPS):
            for name, tilt in tilts.items():
                alike = Window.partitionBy(name)
                state = state.withColumn("given", F.sum(F.col("words") * rate).over(alike))
                step = F.when(F.col("given") > 0, F.least(F.lit(1.0), 1 - F.col(f"target_{name}") / F.col("given")))
                state = state.withColumn(tilt, F.col(tilt) - F.greatest(F.coalesce(step, F.lit(0.0)), F.lit(-1.0)))
                # Beyond the point at which every cell has the largest rate a multiplier changes nothing.
                beyond = F.min(tilted).over(alike) - math.log(most)
                state = state.withColumn("beyond", beyond).withColumn(tilt, F.col(tilt) - F.greatest("beyond", F.lit(0.0)))
        state = written(state.drop("given", "beyond"), "entropy-balancing")
        errors = []
        for name in constraints:
            given = F.sum(F.col("words") * rate).over(Window.partitionBy(name))
            errors.append(F.abs(given - F.col(f"target_{name}")) / F.greatest(F.col(f"target_{name}"), F.lit(1.0)))
        worst = state.select(F.greatest(*errors, F.lit(0.0)).alias("error")).agg(F.max("error")).first()[0]
        if (worst or 0) <= TOLERANCE:
            return state.withColumn("rate", F.round(rate, 9)).drop(*tilts.values())
    raise ValueError(f"the targets can't be met together: {worst:.3%} off after {MAX_ROUNDS * STEPS} steps")


def whole_copies(sizes: DataFrame) -> DataFrame:
    """``sizes`` with ``base`` and ``extra``: each document is taken ``base`` times, ``extra`` of them once more.

    A row of ``sizes`` stands for ``n`` documents of ``size`` words in one cell of
    a source, with their rate and the source's target. The words taken from a source
    miss its target by about half of its smallest document, where it has
    documents of many sizes, and by half of its largest one at most.
    """
    base = F.greatest(F.ceil("rate") - 1, F.lit(0)).cast("long")
    longest_first = Window.partitionBy("source").orderBy("cell", F.col("size").desc())
    due = F.sum((F.col("rate") - F.col("base")) * F.col("n")).over(longest_first.rowsBetween(Window.unboundedPreceding, 0))
    rounded = (
        sizes.withColumn("base", base)
        .withColumn("due", F.floor(F.round(due, 6) + 0.5))
        .withColumn("extra", F.col("due") - F.lag("due", 1, 0).over(longest_first))
        # Rounding can ask for one more than there are after a size that got one less.
        .withColumn("extra", F.greatest(F.lit(0), F.least("extra", "n")).cast("long"))
        .drop("due")
    )
    # A few sizes, each a little smaller than the last, are enough to make up the rest.
    steps = rounded.withColumn("step", F.floor(F.log2("size") * 16)).groupBy("source", "step").agg(
        F.max_by(F.struct("size", "cell", "n", "extra"), F.struct("n", "size", "cell")).alias("of"),
        F.sum((F.col("base") * F.col("n") + F.col("extra")) * F.col("size")).alias("taken"),
        F.first("target").alias("target"),
    )
    sources = steps.groupBy("source").agg(
        F.reverse(F.array_sort(F.collect_list("of"))).alias("steps"), (F.first("target") - F.sum("taken")).alias("missing")
    )
    more = "greatest(-s.extra, least(s.n - s.extra, cast(round(a.missing / s.size) as bigint)))"
    made_up = F.expr(
        f"""aggregate(steps,
            named_struct('missing', missing, 'changes', cast(array() as array<struct<size: bigint, cell: bigint, change: bigint>>)),
            (a, s) -> named_struct(
                'missing', a.missing - {more} * s.size,
                'changes', if({more} = 0, a.changes, concat(a.changes, array(named_struct('size', s.size, 'cell', s.cell, 'change', {more}))))
            )).changes"""
    )
    changes = sources.select(F.explode(made_up).alias("c")).select("c.*")
    return rounded.join(changes, ["cell", "size"], "left").withColumn("extra", F.col("extra") + F.coalesce("change", F.lit(0))).drop("change")


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, steady: Sequence[str] = (), source: str = "source"
) -> DataFrame:
    """How many whole copies of each document a mix of all sources takes.

    Returns doc_id, source, size (words), source_size, target, copies (0 to
    ``most``) and taken (size times copies), one row for each input row. The
    sources' targets are those of ``weighted_targets``. Of each column named in
    ``steady`` every value keeps its share of all words; without any, all
    documents of a source have the same rate.

    A null text has no words; documents without words are taken 0 times. Null is
    a source of its own. Which documents of one size get the extra copy follows a hash of
    their doc_id, so the result is the same in every run.
    """
    columns = ["source", *[f"steady_{i}" for i in range(len(steady))]]
    named = [F.col(name).alias(column) for name, column in zip([source, *steady], columns)]
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    sized = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), *named, size), "document-sizes")

    groups = written(sized.groupBy(*columns, "size").agg(F.count("*").alias("n")), "document-groups")
    words = F.sum(F.col("size") * F.col("n"))
    targets = written(weighted_targets(groups.groupBy("source").agg(words.alias("source_size")), weights, most), "source-targets")
    cells = groups.where("size > 0").groupBy(*columns).agg(words.cast("double").alias("words"))
    cells = cells.withColumn("cell", F.row_number().over(Window.orderBy(*columns)).cast("long"))
    cells = cells.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of", "source_size").withColumnRenamed("target", "target_source")
    for column in columns[1:]:
        cells = cells.withColumn(f"target_{column}", F.sum("words").over(Window.partitionBy(column)))
    rates = balanced_rates(cells, columns, most).select(*[F.col(c).alias(f"of_{c}") for c in columns], "cell", "rate", F.col("target_source").alias("target"))
    same_cell = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in columns]
    copies = written(whole_copies(groups.where("size > 0").join(rates, same_cell).select("source", "cell", "size", "n", "rate", "target")), "copies")

    of_document = sized.join(rates.select("cell", *[f"of_{c}" for c in columns]), same_cell, "left").select("doc_id", "source", "size", "cell")
    parts = F.ceil(F.col("n") / PART_ROWS)
    dealt = of_document.join(copies.select("cell", "size", "n", "base", "extra"), ["cell", "size"], "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64("doc_id"), parts), F.pmod(F.xxhash64("doc_id"), F.lit(1024)))
    )
    # The extra copies of a size are dealt over its parts in proportion to their documents.
    counted = dealt.where("extra > 0").groupBy("cell", "size", "part").agg(F.count("*").alias("here"), F.first("n").alias("n"), F.first("extra").alias("extra"))
    so_far = F.sum("here").over(Window.partitionBy("cell", "size").orderBy("part"))
    given = "cast(cast({} as decimal(38, 0)) * extra div n as bigint)"
    shares = counted.withColumn("so_far", so_far).select(
        "cell", "size", "part", (F.expr(given.format("so_far")) - F.expr(given.format("(so_far - here)"))).alias("share")
    )
    place = F.row_number().over(Window.partitionBy("cell", "size", "part").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    numbered = dealt.withColumn("place", place).join(shares, ["cell", "size", "part"], "left")
    taken = F.coalesce(F.col("base") + (F.col("place") <= F.coalesce("share", F.lit(0))).cast("long"), F.lit(0)).cast("long")
    return (
        numbered.withColumn("copies", taken)
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )
