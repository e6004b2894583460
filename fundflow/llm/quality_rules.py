"""Quality rules with risk-controlled thresholds.

Text metrics such as the share of symbols or of repeated passages reject a
document when they exceed a cutoff.  The cutoffs are chosen on labelled
documents so that, within each stratum (a language, say), good documents are
rejected at a rate of at most ``max_false_rejection`` with confidence
``1 - error``:

* The settings of all rules together form one sequence, from the loosest to the
  strictest; each rejects whatever those before it reject.
* For each stratum the settings are tested in that order.  One passes if it
  rejects so few good documents that the exact binomial probability of so few,
  were the true rate above the allowed one, is within the error share.  Testing
  stops at the first failure, so the sequence needs no further correction.
* The error is divided by the number of strata (Bonferroni).

A stratum in which no setting passes, for want of labels for instance, has only
the base rule: with four strata, a rate of 1% and an error of 5% it takes 436
good documents.  All steps are DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.llm.text import let, row_key, saved, shingle_hashes, small_side, with_copies, words

REPEAT_WINDOW = 5
# A rule's metric as SQL, and the cutoffs above which it rejects, one for each setting.  Symbols tighten first,
# as prose has hardly any; repeated lines and passages also occur in good texts.
SHARES = [0.9, 0.9, 0.8, 0.8, 0.7, 0.7, 0.6, 0.6, 0.5, 0.5, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1, 0.075, 0.05]
RULES = {
    "symbols_per_word": ("try_divide(n_symbols, n_words)", [3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1, *[0.05] * 10]),
    "duplicate_line_share": ("try_divide(n_dup_lines, n_lines)", SHARES),
    "repeated_word_share": ("try_divide(n_repeat_words, n_words)", SHARES),
    "capitals_per_word": ("try_divide(n_capital_runs, n_words)", [3.0, 2.0, 1.5, 1.0, 0.9, 0.8, 0.7, 0.6, 0.5, *SHARES[9:]]),
    "word_length": ("try_divide(word_chars, n_words)", [40.0, 30.0, 25.0, 20.0, 20.0, 17.0, 17.0, 15.0, 15.0, 15.0,
                                                        13.0, 13.0, 12.0, 12.0, 11.0, 11.0, 10.0, 10.0, 10.0]),
}
SETTINGS = len(SHARES)


def _words_in_repeats(hashes: Column) -> Column:
    """Words covered by the windows whose hash occurs more than once in ``hashes``."""
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    marked = let(ordered, lambda s: F.transform(s, lambda x, j: F.struct(
        x["i"].alias("i"), (x["h"].eqNullSafe(F.get(s, j - 1)["h"]) | x["h"].eqNullSafe(F.get(s, j + 1)["h"])).alias("again"))))
    starts = F.array_sort(F.transform(F.filter(marked, lambda x: x["again"]), lambda x: x["i"]))
    # Each start adds the words that the window before it has not covered.
    added = let(starts, lambda p: F.transform(p, lambda at, j: F.least(
        F.lit(REPEAT_WINDOW), at - F.coalesce(F.get(p, j - 1), at - REPEAT_WINDOW))))
    return F.aggregate(added, F.lit(0), lambda total, x: total + x)


def text_metrics(docs: DataFrame, *keep: str) -> DataFrame:
    """Counts per row of ``docs``, which has a ``text``; the columns named in ``keep`` stay.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, markup-like
    characters; ``n_lines`` with a word and ``n_dup_lines`` of them equal to an
    earlier one; ``n_repeat_words``, words in five-word passages that the text
    holds more than once; ``n_capital_runs``, pairs of capitals.  All are 0 for a
    null or empty text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def of_words(tokens: Column) -> Column:
        repeats = let(shingle_hashes(tokens, REPEAT_WINDOW), lambda hashes: F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), _words_in_repeats(hashes)).otherwise(F.lit(0)))
        return F.struct(F.size(tokens).alias("n_words"), F.length(F.array_join(tokens, "")).alias("word_chars"),
                        repeats.alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))

    with_word = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        *keep, let(words(text), of_words).alias("_w"), let(with_word, of_lines).alias("_l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}{2}")).alias("n_capital_runs"))
    names = {"n_words": "_w", "word_chars": "_w", "n_symbols": None, "n_dup_lines": "_l", "n_repeat_words": "_w",
             "n_lines": "_l", "n_capital_runs": None}
    return counted.select(*keep, *[F.col(f"{at}.{c}" if at else c).cast("long").alias(c) for c, at in names.items()])


def _log_factorial(n: Column) -> Column:
    """Natural logarithm of n!: Stirling's series ten above, and back."""
    z = n.cast("double") + 11
    series = ((z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi)
              + 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z))
    back = F.lit(0.0)
    for k in range(1, 11):
        back = back + F.log(n.cast("double") + k)
    return series - back


def binomial_at_most(k: Column, n: Column, rate: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials of probability ``rate``.

    Terms more than ten standard deviations below ``k`` do not show in a double.
    """
    reach = F.ceil(10 * F.sqrt(n * rate) + 60)
    term = lambda i: F.exp(_log_factorial(n) - _log_factorial(i) - _log_factorial(n - i)
                           + i * math.log(rate) + (n - i) * math.log1p(-rate))
    return F.aggregate(F.sequence(F.greatest(k - reach, F.lit(0)).cast("long"), k.cast("long")), F.lit(0.0),
                       lambda total, i: total + term(i))


def settings_met() -> Column:
    """How many settings, from the loosest on, a row of metrics meets; all stricter ones reject it."""
    def met(metric: str, cutoffs: list[float]) -> Column:
        value = F.coalesce(F.expr(metric), F.lit(0.0))
        return F.size(F.filter(F.array(*[F.lit(c) for c in cutoffs]), lambda c: value <= c))

    return F.least(*[met(metric, cutoffs) for metric, cutoffs in RULES.values()])


def select_settings(good: DataFrame, max_false_rejection: float = 0.01, error: float = 0.05) -> DataFrame:
    """The strictest ``setting`` (from 0) that passes for each ``stratum``; strata where none does are left out.

    ``good`` has the metrics and the ``stratum`` of the labelled good documents.
    """
    met = good.select("stratum", settings_met().alias("_met"))
    counts = met.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.count_if(F.col("_met") <= i) for i in range(SETTINGS)]).alias("_rejected"))
    tests = counts.select("stratum", "n", F.posexplode("_rejected").alias("setting", "k"))
    # One row: the number of strata.
    tests = tests.crossJoin(F.broadcast(counts.agg(F.count(F.lit(1)).alias("_strata"))))
    likely = F.col("k") >= F.col("n") * max_false_rejection
    chance = binomial_at_most(F.when(likely, 0).otherwise(F.col("k")), F.col("n"), max_false_rejection)
    # Stricter settings reject no fewer, so none passes after a failure.
    return (tests.filter(~likely & (chance <= F.lit(error) / F.col("_strata")))
            .groupBy("stratum").agg(F.max("setting").alias("setting")))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", min_words: int = 10, max_repeat_percent: int = 20,
          max_false_rejection: float = 0.01, error: float = 0.05) -> DataFrame:
    """Metrics and verdict for each row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and the ``stratum`` column, ``labels`` has
    ``doc_id`` and ``quality`` (1 for good); other columns are not read.
    ``base_failed`` marks texts of fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` percent of their words in repeated passages;
    ``kept`` those that neither fail it nor exceed a cutoff of the selected setting.  A null
    stratum is one of its own.  A document labelled both ways counts as not
    good.  Without labels only the base rule rejects.
    """
    keyed = docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), "text", *row_key("doc_id", "text"),
                        F.xxhash64("text").alias("text_key"))
    measured = saved(text_metrics(keyed, "doc_id", "stratum", "key_a", "key_b", "text_key"), "text-metrics")
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = measured.withColumn("base_failed", base_failed)
    good_ids = (labels.groupBy(F.col("doc_id").alias("_id")).agg(F.min("quality").alias("_quality"))
                .filter("_quality = 1 AND _id IS NOT NULL"))
    good = measured.filter("NOT base_failed").join(good_ids, F.col("doc_id") == F.col("_id"), "left_semi")
    # The bound holds for independent trials, so copies of a text are one.
    good = good.dropDuplicates(["stratum", "text_key"])
    settings = saved(select_settings(good, max_false_rejection, error), "quality-settings")
    settings = settings.withColumnRenamed("stratum", "_stratum")
    judged = measured.join(small_side(settings), F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    rejected = F.coalesce(settings_met() <= F.col("setting"), F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~rejected).select(*measured.columns, "kept")


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that the rules reject; columns unchanged."""
    plan = (judge(docs, labels, **options).filter("kept").groupBy("key_a", "key_b")
            .agg(F.count(F.lit(1)).alias("n_rows")).withColumn("copies", F.col("n_rows")))
    return with_copies(docs, saved(plan, "good-documents"), ["doc_id", "text"])
