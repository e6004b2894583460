"""Mix sources to target word counts by entropy balancing.

Every document may be taken 0 to ``max_copies`` times.  Without targets each
is taken once on average.  The rates that meet the targets while departing
least, in relative entropy, from that even mix are the even ones tilted
exponentially by document size: the log-odds of a copy are ``tilt * size``
with one tilt per source, the dual variable of the source's word constraint.

The dual is convex and smooth.  It is solved by Newton steps, each one grouped
aggregate over a table of (source, size, documents); documents of equal source
and size share a rate, so the text is read once and the steps read that much
smaller table.  Sources stay rows of a table throughout; the loop brings one
number per step to the driver.

Rates become whole copies by systematic rounding along the documents of a
source in order of size: the running total of rates is cut at whole numbers.
This keeps a source's words within about one document of its target.  The
running total comes from range-partitioned rows, so a source that holds much
of the corpus is spread over many tasks; it is kept in integers, so reruns
give the same copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.llm.text import WHITE_SPACE, row_key, saved, small_side, with_copies, words

# Rates are added up as multiples of this share of a copy.
COPY_BITS = 24
ONE_COPY = 1 << COPY_BITS


def cyclic_targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5,
                   max_copies: int = 2) -> DataFrame:
    """Add ``target``: words to take from each source.

    ``sources`` has ``source`` and ``source_size``.  Sources in code point
    order, null last, get the weights in turn and share ``total_share`` of all
    words.  No target exceeds ``max_copies`` times its source; what is over is
    shared among the rest by weight.  That is the common level at which
    ``min(cap, weight * level)`` adds up to the total, read off the sources in
    the order in which they reach their caps.
    """
    # One row per source: the windows without a partition key run over that small table.
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    rows = (sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
            .withColumn("_cap", F.col("source_size") * F.lit(float(max_copies)))
            .withColumn("_full_at", F.col("_cap") / F.col("_weight")))
    by_cap = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(total_share)
              - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(rest))
    rows = rows.withColumn("_level", level)
    # The first source that does not reach its cap fixes the level for all that follow.
    first = F.min(F.when(F.col("_level") <= F.col("_full_at"),
                         F.struct("_full_at", "_level"))).over(everything)
    rows = rows.withColumn("_fixed", first["_level"])
    return rows.withColumn("target", F.least("_cap", F.coalesce(F.col("_weight") * F.col("_fixed"), F.col("_cap")))
                           ).drop("_weight", "_cap", "_full_at", "_level", "_fixed")


def _rate(tilt, size, mean_size, max_copies: int):
    return F.lit(float(max_copies)) / (F.lit(1.0) + F.lit(float(max_copies - 1)) * F.exp(-tilt * size / mean_size))


def solve_tilts(histogram: DataFrame, sources: DataFrame, max_copies: int = 2, tolerance: float = 1e-9,
                max_steps: int = 60) -> DataFrame:
    """Add ``tilt`` to ``sources`` so that the tilted rates meet each ``target``.

    ``histogram`` has ``source``, ``size`` and ``n`` documents.  Steps are taken
    on the log-odds of the words taken, where the constraint is nearly a
    straight line, and halve the bracket whenever one would leave it.  A source
    whose target is all it can give gets a null tilt, as does one without words.
    """
    cap = F.col("source_size") * F.lit(float(max_copies))
    state = sources.withColumns({
        "_mean": F.col("source_size") / F.col("n_docs"), "_open": (F.col("target") > 0) & (F.col("target") < cap * (1 - 1e-12)),
        "tilt": F.lit(0.0), "_low": F.lit(-1e6), "_high": F.lit(1e6)})
    state = saved(state, "mix-tilts")
    cells = histogram.select(F.col("source").alias("_source"), "size", "n")
    for _ in range(max_steps):
        rate = _rate(F.col("tilt"), F.col("size"), F.col("_mean"), max_copies)
        share = rate / F.lit(float(max_copies))
        sums = (cells.join(small_side(state.filter("_open")), F.col("_source").eqNullSafe(F.col("source")))
                .groupBy("source").agg(
                    F.sum(F.col("n") * F.col("size") * rate).alias("_got"),
                    F.sum(F.col("n") * F.col("size") * rate * (1 - share) * F.col("size") / F.col("_mean")).alias("_slope"))
                .withColumnRenamed("source", "_source"))
        joined = state.join(sums, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
        got, target = F.col("_got"), F.when(F.col("_open"), F.col("target"))
        gap = F.log(F.try_divide(got, cap - got)) - F.log(F.try_divide(target, cap - target))
        # Where rates are so extreme that the gap or the slope vanishes, the bracket is halved.
        gap = F.coalesce(gap, F.signum(got - target))
        step = F.col("tilt") - F.try_divide(gap * got * (cap - got), F.col("_slope") * cap)
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("_low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("_high"))
        joined = joined.withColumns({"_low": low, "_high": high, "_step": step, "_off": F.try_divide(F.abs(got - target), target)})
        inside = (F.col("_step") > F.col("_low")) & (F.col("_step") < F.col("_high"))
        moved = F.when(F.coalesce(inside, F.lit(False)), F.col("_step")).otherwise((F.col("_low") + F.col("_high")) / 2)
        met = F.col("_off") <= tolerance
        state = saved(joined.withColumn("tilt", F.when(~F.col("_open") | met, F.col("tilt")).otherwise(moved))
                      .drop("_got", "_slope", "_step"), "mix-tilts")
        worst = state.filter("_open").agg(F.max("_off")).first()[0]
        state = state.drop("_off")
        if worst is None or worst <= tolerance:
            break
    return state.withColumn("tilt", F.when(F.col("_open"), F.col("tilt"))).drop("_open", "_low", "_high")


def plan_mix(docs: DataFrame, targets=cyclic_targets, max_copies: int = 2) -> DataFrame:
    """How often to take each document: one row per row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are not
    read.  ``targets`` adds a ``target`` to a table of ``source``,
    ``source_size`` and ``n_docs``.  Returns ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target``, ``copies`` and the row's content key.
    A null text has no words; documents without words are taken once.  Null
    sources form one source.  An empty table gives an empty plan.
    """
    key_a, key_b = row_key("doc_id", "source", "text")
    sized = saved(docs.select("doc_id", "source", F.size(words(F.col("text"), WHITE_SPACE)).cast("long").alias("size"),
                              key_a, key_b), "mix-sizes")
    histogram = saved(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mix-histogram")
    sources = histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"),
                                              F.sum("n").alias("n_docs"))
    solved = solve_tilts(histogram, saved(targets(sources, max_copies=max_copies), "mix-sources"), max_copies)
    solved = solved.withColumnRenamed("source", "_source")

    rate = (F.when(F.col("size") == 0, F.lit(1.0))
            .when(F.col("tilt").isNotNull(), _rate(F.col("tilt"), F.col("size"), F.col("_mean"), max_copies))
            .when(F.col("target") > 0, F.lit(float(max_copies))).otherwise(F.lit(0.0)))
    rated = (sized.join(small_side(solved), F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("_rate", F.round(rate * F.lit(ONE_COPY)).cast("long"))
             .drop("_source", "_mean", "tilt", "n_docs"))
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.col("key_a"), F.col("key_b")]
    placed = saved(rated.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "mix-rates")
    # One row per range partition; its window is over that small table.
    parts = placed.groupBy("_part").agg(F.sum("_rate").alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("_part").alias("_p"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    running = F.sum("_rate").over(Window.partitionBy("_part").orderBy(*order)
                                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    upto = F.col("_before") + F.col("_running") + F.lit(ONE_COPY // 2)
    return (placed.withColumn("_running", running).join(small_side(parts), F.col("_part") == F.col("_p"))
            .withColumn("copies", (F.shiftright(upto, COPY_BITS) - F.shiftright(upto - F.col("_rate"), COPY_BITS)).cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "copies", "key_a", "key_b"))


def mix(docs: DataFrame, targets=cyclic_targets, max_copies: int = 2) -> DataFrame:
    """``docs`` with each row dropped or repeated so that sources meet their targets; columns unchanged."""
    plan = (plan_mix(docs, targets, max_copies).groupBy("key_a", "key_b")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("copies").alias("copies")))
    return with_copies(docs, saved(plan, "mix-plan"), ["doc_id", "source", "text"])
