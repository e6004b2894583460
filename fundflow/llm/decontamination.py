"""Find benchmark passages in documents: a prefix-filtered set join on word shingles.

A benchmark item is contained in a document where ``window`` consecutive words
of it (all of them, for a shorter item) stand in the document in the same
order.  Steps:

1. One pass over the documents keeps the positions whose shingle occurs in any
   benchmark item.  Everything later works on this small table.
2. Shingles are ordered by rarity, counted over that table.  A window that is
   wholly contained must share its rarest shingle, so that one shingle is its
   prefix: only alignments of item and document that share a prefix shingle are
   candidates.
3. An alignment must leave room for its whole window in the document, and the
   window must match exactly: the alignment's matching positions have to follow
   each other without a gap over the length of the window.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.llm.text import (
    NOT_ALPHANUMERIC, ascii_lower, let, row_key, saved, shingle_hashes, small_side, with_copies, words,
)

SHINGLE = 5


def _shingles(tokens, widths: list[int]):
    """A row per width: ``width`` and its shingle hashes in order."""
    return F.array(*[F.struct(F.lit(k).alias("width"), shingle_hashes(tokens, k).alias("hashes")) for k in widths])


def benchmark_shingles(benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Item shingles in order: ``item_id``, ``n_item``, ``width``, ``at`` and ``shingle``.

    ``width`` is the shingle length used for the item: 5 words, or all words
    of a shorter item.  Repeated rows of an item count once.  Items without
    words have no rows; a null id counts as an empty one.
    """
    items = (benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                              words(ascii_lower(F.col("text")), NOT_ALPHANUMERIC).alias("tokens"))
             .filter(F.size("tokens") > 0).dropDuplicates(["item_id", "tokens"])
             .withColumn("width", F.least(F.size("tokens"), F.lit(min(SHINGLE, window)))))
    widths = list(range(1, min(SHINGLE, window) + 1))
    per_width = F.filter(_shingles(F.col("tokens"), widths), lambda s: s["width"] == F.col("width"))
    return (items.withColumn("version", F.xxhash64("tokens"))
            .select("item_id", "version", F.size("tokens").alias("n_item"), "width",
                    F.posexplode(F.element_at(per_width, 1)["hashes"]).alias("at", "shingle")))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5) -> DataFrame:
    """Contamination of each row of ``docs`` by ``benchmark``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are not read.  Returns ``doc_id``, the content key,
    ``n_words``, ``n_hit`` (words inside any contained window), ``item_ids``
    (items with a contained window, as sorted strings) and ``contaminated``:
    at least ``min_percent`` percent of the words are hit.  A null or empty text
    has no words and is clean; an empty benchmark leaves every document clean.
    """
    items = saved(benchmark_shingles(benchmark, window), "benchmark-shingles")
    wanted = saved(items.select(F.col("width").alias("_width"), F.col("shingle").alias("_shingle")).distinct(),
                   "benchmark-distinct")
    # At most one width per possible shingle length.
    widths = sorted(r[0] for r in wanted.select("_width").distinct().collect())

    # Width 0 carries each document's word count through the same pass.
    arrays = let(words(ascii_lower(F.col("text")), NOT_ALPHANUMERIC), lambda tokens: F.concat(
        F.array(F.struct(F.lit(0).alias("width"), F.array(F.size(tokens).cast("long")).alias("hashes"))),
        *([_shingles(tokens, widths)] if widths else [])))
    rows = (docs.select("doc_id", *row_key("doc_id", "text"), F.explode(arrays).alias("_s"))
            .select("doc_id", "key_a", "key_b", F.col("_s.width").alias("width"),
                    F.posexplode("_s.hashes").alias("pos", "shingle")))
    found = rows.join(small_side(wanted), (F.col("width") == F.col("_width")) & (F.col("shingle") == F.col("_shingle")),
                      "left")
    found = saved(found.filter("width = 0 OR _shingle IS NOT NULL").drop("_width", "_shingle"), "benchmark-positions")
    texts = found.filter("width = 0").select("doc_id", "key_a", "key_b", F.col("shingle").alias("n_words"))
    # Equal rows have equal positions: keep one of each.
    places = found.filter("width > 0").select("key_a", "key_b", "width", "pos", "shingle").distinct()

    counts = places.groupBy("width", "shingle").agg(F.count(F.lit(1)).alias("n"))
    ranked = items.join(counts, ["width", "shingle"], "left")
    # Shingles in a window, and the rarest of those that start in each window.
    per_window = F.least("n_item", F.lit(window)) - F.col("width")
    item = Window.partitionBy("item_id", "version").orderBy("at")
    rarity = F.struct(F.coalesce("n", F.lit(0)).alias("n"), F.col("shingle"), F.col("at"))
    ranked = ranked.withColumns({
        "_span": per_window, "_rarest": F.min(rarity).over(item.rowsBetween(0, max(window - SHINGLE, 0)))})
    ranked = saved(ranked.select("item_id", "version", "n_item", "width", "at", "shingle", "_span", "_rarest"),
                   "benchmark-ranked")
    prefixes = (ranked.filter(F.col("at") + F.col("_span") <= F.col("n_item") - F.col("width"))
                .select("item_id", "version", "width", F.col("_rarest.at").alias("at"),
                        F.col("_rarest.shingle").alias("shingle")).distinct())
    candidates = (places.join(small_side(saved(prefixes, "benchmark-prefixes")), ["width", "shingle"])
                  .select("key_a", "key_b", "item_id", "version", (F.col("pos") - F.col("at")).alias("shift")).distinct())
    aligned = (places.join(small_side(ranked.drop("_rarest")), ["width", "shingle"])
               .withColumn("shift", F.col("pos") - F.col("at"))
               .join(candidates, ["key_a", "key_b", "item_id", "version", "shift"], "left_semi"))
    diagonal = Window.partitionBy("key_a", "key_b", "item_id", "version", "shift").orderBy("pos")
    runs = (aligned.withColumn("_run", F.col("pos") - F.row_number().over(diagonal))
            .groupBy("key_a", "key_b", "item_id", "version", "shift", "_run")
            .agg(F.min("pos").alias("start"), F.max(F.col("pos") + F.col("width")).alias("end"),
                 F.count(F.lit(1)).alias("n"), F.first("_span").alias("_span"))
            .filter(F.col("n") > F.col("_span")))

    by_start = Window.partitionBy("key_a", "key_b").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    hits = (runs.withColumn("_new", F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(reached, F.lit(0)))))
            .groupBy(F.col("key_a").alias("_a"), F.col("key_b").alias("_b"))
            .agg(F.sum("_new").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    out = texts.join(hits, (F.col("key_a") == F.col("_a")) & (F.col("key_b") == F.col("_b")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return out.select("doc_id", "key_a", "key_b", "n_words", n_hit.alias("n_hit"),
                      F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                      ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias("contaminated"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5) -> DataFrame:
    """``docs`` without its contaminated rows; columns unchanged."""
    plan = (contamination(docs, benchmark, window, min_percent).filter(~F.col("contaminated"))
            .groupBy("key_a", "key_b").agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("copies", F.col("n_rows")))
    return with_copies(docs, saved(plan, "clean-documents"), ["doc_id", "text"])
