"""Group documents whose word shingles overlap: an exact Jaccard self-join by T-occurrence search.

Two documents link when their shingle sets reach a given Jaccard similarity.
The join is exact, and every step is spread over tasks:

1. One pass over the texts makes each document's shingle set.  Equal sets are
   collapsed, so a group of copies, however large, goes on as one set.
2. A set with enough shingles that no other set has can't link and drops out, as most
   do.  The quarter of all shingles with the lowest hashes shows that.
3. The others are compared only if they can reach the similarity: in one global order
   of shingles, rare ones first, two such sets share one of their first few (the
   prefix filter).
4. Each set joins the first set that it shares a prefix shingle with, so near copies
   come together.  These companies are cut into slabs of bounded size, and each slab
   is searched together with the last sets of the one before, which ties near copies
   in different slabs.
5. Sets that are linked by now need no comparison with each other, so a large group
   of near copies is not compared in all pairs.  Other slabs are compared if sets of
   fitting sizes in them share a prefix shingle; each such pair is a task group of its own.
6. Within a slab or a pair of slabs, each set is a query against an inverted index of
   the other slab.  A match must occur in at least T of the query's lists.  As in
   DivideSkip, the short lists are merged by counting, and only what is frequent
   enough there is looked up in the few longest lists by binary search.
   Links are thinned to a spanning forest.
7. Connected components of the links are the groups.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.llm.components import connected_components
from fundflow.llm.text import (
    ascii_lower, let, row_key, saved, saved_meanwhile, shingle_hashes, small_side, with_copies, words,
)
from fundflow.operators.ranking import positions_within_groups

# The search runs on executors; ship it by value so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Shingle hashes below this are a quarter of all; those that only one set has are counted.
COUNTED_BELOW = -(1 << 63) + (1 << 62)
# Sets in one slab, and how many of them are also searched with the next one.
SLAB, OVERLAP = 128, 32


def _shingle_set(width: int):
    return F.array_sort(F.array_distinct(
        let(words(ascii_lower(F.col("text"))), lambda tokens: shingle_hashes(tokens, width))))


def _needed(size, percent: int):
    """Shingles that a set of ``size`` shares at least with any linked set."""
    return F.ceil(size * percent / F.lit(100.0) - F.lit(1e-9)).cast("int")


class SlabIndex:
    """Inverted lists over the shingle sets of one slab."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        shingles = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets), dtype=np.int64), self.sizes)
        order = np.argsort(shingles, kind="stable")
        self.owners = owners[order]
        self.shingles, self.starts = np.unique(shingles[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(order))

    def search(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Members whose Jaccard similarity with ``query`` is at least ``percent`` percent."""
        least = -(-percent * len(query) // 100)
        at = np.searchsorted(self.shingles, query)
        at[at == len(self.shingles)] = 0
        at = at[self.shingles[at] == query]
        if len(at) < least:
            return np.empty(0, dtype=np.int64)
        lengths = self.ends[at] - self.starts[at]
        at = at[np.argsort(lengths, kind="stable")]
        # The longest lists are set aside, fewer than T of them.
        n_long = min(least - 1, int(least / (1 + np.log2(1 + lengths.max()))))
        short, long = at[:len(at) - n_long], at[len(at) - n_long:]
        merged = np.concatenate([self.owners[self.starts[i]:self.ends[i]] for i in short])
        counts = np.bincount(merged, minlength=len(self.sizes))
        found = np.flatnonzero(counts >= least - n_long)
        counts = counts[found]
        for i in long:
            if not len(found):
                break
            owners = self.owners[self.starts[i]:self.ends[i]]
            place = np.searchsorted(owners, found)
            place[place == len(owners)] = 0
            counts += owners[place] == found
        union = len(query) + self.sizes[found] - counts
        return found[100 * counts >= percent * union]


def _spanning_links(left: pd.DataFrame, right: pd.DataFrame | None, percent: int) -> list[tuple[int, int]]:
    """Links between two slabs, or within one, that join them as all links would."""
    nodes = left["node"].tolist() + (right["node"].tolist() if right is not None else [])
    parent = list(range(len(nodes)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    index = SlabIndex(left["shingles"].tolist())
    queries, offset = (left, 0) if right is None else (right, len(left))
    links = []
    for i, query in enumerate(queries["shingles"]):
        for j in index.search(query, percent).tolist():
            a, b = root(offset + i), root(j)
            if a != b:
                parent[a] = b
                links.append((nodes[offset + i], nodes[j]))
    return links


def _search_pairs(percent: int):
    """Answer the rows of slab pairs, which arrive grouped, one pair at a time."""
    def answer(rows: list[pd.DataFrame]) -> pd.DataFrame:
        pair = pd.concat(rows)
        own, other = pair[pair["side"] == 0], pair[pair["side"] == 1]
        return pd.DataFrame(_spanning_links(own, other if len(other) else None, percent), columns=["a", "b"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, waiting = None, []
        for batch in batches:
            for key, rows in batch.groupby(["low", "high"], sort=False):
                if key != current and waiting:
                    yield answer(waiting)
                    waiting = []
                current = key
                waiting.append(rows)
        if waiting:
            yield answer(waiting)

    return run


def _with_possible_links(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` of the sets that may link: those that have too few shingles of their own to rule it out.

    ``sets`` has ``node``, ``n_shingles`` and ``low``, the set's shingles below ``COUNTED_BELOW``.
    """
    own = (sets.select("node", F.explode("low").alias("shingle")).groupBy("shingle")
           .agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("n")).filter("n = 1")
           .groupBy("node").agg(F.count(F.lit(1)).alias("own")))
    shareable = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    return (sets.select("node", "n_shingles").join(own, "node", "left")
            .filter(shareable >= _needed(F.col("n_shingles"), percent)).select("node"))


def _whole_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``node``, ``n_shingles`` and ``shingles`` of the ``wanted`` nodes, whose texts are read again.

    ``wanted`` has the content key of each ``node`` and whether its text may be there ``several`` times.
    """
    a, b = row_key("doc_id", "text")
    wanted = small_side(wanted.withColumnsRenamed({"key_a": "_a", "key_b": "_b"}))
    found = (docs.select("text", a, b).join(wanted, (F.col("key_a") == F.col("_a")) & (F.col("key_b") == F.col("_b")))
             .select("node", "several", "text"))
    once = found.filter("NOT several").unionByName(found.filter("several").dropDuplicates(["node"]))
    return (once.select("node", _shingle_set(width).alias("shingles"))
            .select("node", F.size("shingles").alias("n_shingles"), "shingles"))


def _shared_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle``, ``node`` and ``n_shingles`` for the shingles in each set's prefix that other sets have too."""
    postings = sets.select("node", "n_shingles", F.explode("shingles").alias("shingle"))
    shared = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    of_set = Window.partitionBy("node")
    # Shingles of its own come first in a set's order; shared ones fill the rest of its prefix.
    own = F.col("n_shingles") - F.col("_shared")
    return (postings.join(shared, "shingle")
            .withColumns({"_place": F.row_number().over(of_set.orderBy("n", "shingle")), "_shared": F.count(F.lit(1)).over(of_set)})
            .filter(F.col("_place") + own <= F.col("n_shingles") - _needed(F.col("n_shingles"), percent) + 1)
            .select("shingle", "node", "n_shingles"))


def _in_slabs(nodes: DataFrame, group: str) -> DataFrame:
    """``nodes`` with ``part``: each ``group`` is cut into parts of bounded size, by the number of shingles.

    ``ends`` marks the last sets of each part.
    """
    placed = positions_within_groups(nodes, [group], [F.col("n_shingles"), F.col("node")])
    return placed.withColumns({"part": F.floor((F.col("position") - 1) / SLAB), "ends": (F.col("position") - 1) % SLAB >= SLAB - OVERLAP}
                              ).drop("position", "_part")


def _companies(prefixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(the ``slab`` of each ``node``, the sets ``node`` that are searched together in each ``slab``).

    A set's company is the first set that it shares a prefix shingle with; a slab is a part of a company.
    """
    firsts = (prefixes.groupBy("shingle").agg(F.min("node").alias("first"), F.max("node").alias("_last"))
              .filter("first < _last").drop("_last"))
    company = prefixes.join(firsts, "shingle").groupBy("node", "n_shingles").agg(F.min("first").alias("first"))
    placed = saved(_in_slabs(saved(company, "companies"), "first"), "places")
    # A slab goes by its smallest node.
    names = saved(placed.groupBy("first", "part").agg(F.min("node").alias("slab")), "slab-names")
    slabs = saved(placed.join(names, ["first", "part"]).select("node", "n_shingles", "slab"), "slabs")
    after = placed.filter("ends").withColumn("part", F.col("part") + 1).join(names, ["first", "part"])
    return slabs, saved(slabs.select("node", "slab").unionByName(after.select("node", "slab")), "slab-members")


def _large_groups_apart(slabs: DataFrame, links: DataFrame) -> DataFrame:
    """``node``, ``slab`` and ``linked``: sets that ``links`` join to more than a slab of others get slabs without any other sets.

    ``linked`` names their group and is null for all others, which stay together as they were in ``slabs``.
    """
    members = saved(connected_components(links), "linked-sets")
    large = members.groupBy("component").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > SLAB)
    members = saved(members.join(large, "component").select("node", F.col("component").alias("linked")), "large-groups")
    known = slabs.join(small_side(members), "node", "left")
    apart = _in_slabs(known.filter("linked IS NOT NULL").select("node", "n_shingles", "linked"), "linked")
    sets = saved(apart.select("node", "linked", F.col("linked").alias("_of"), "part").unionByName(
        known.filter("linked IS NULL").select("node", "linked", F.col("slab").alias("_of"), F.lit(-1).cast("long").alias("part"))), "regrouped")
    names = sets.groupBy("_of", "part").agg(F.min("node").alias("slab"))
    return saved(sets.join(names, ["_of", "part"]).select("node", "slab", "linked"), "slabs")


def _slab_pairs(prefixes: DataFrame, slabs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``low``, ``high`` of different slabs that may hold links not known yet."""
    held = saved(prefixes.join(slabs, "node").groupBy("shingle", "slab", "linked").agg(
        F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most")), "slab-shingles")
    low, high = held.alias("low"), held.alias("high")
    fits = ((100 * F.col("low.most") >= percent * F.col("high.least")) & (100 * F.col("high.most") >= percent * F.col("low.least")))
    joined = F.coalesce(F.col("low.linked") == F.col("high.linked"), F.lit(False))
    pairs = low.join(high, (F.col("low.shingle") == F.col("high.shingle")) & (F.col("low.slab") < F.col("high.slab")) & fits & ~joined)
    return saved(pairs.select(F.col("low.slab").alias("low"), F.col("high.slab").alias("high")).distinct(), "slab-pairs")


def _search(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` found within each pair ``low``, ``high``; ``sets`` has the shingles of both sides."""
    dealt = (sets.select("low", "high", "side", "node", "shingles")
             .repartition("low", "high").sortWithinPartitions("low", "high", "side"))
    return saved(dealt.mapInPandas(_search_pairs(percent), "a long, b long"), "links")


def _linked_sets(sets: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join the sets as all links would."""
    slabs, members = _companies(prefixes)
    within = small_side(members).select("node", F.col("slab").alias("low"), F.col("slab").alias("high"), F.lit(0).alias("side"))
    near = _search(sets.join(within, "node"), percent)
    slabs = _large_groups_apart(slabs, near)
    pairs = _slab_pairs(prefixes, slabs, percent)
    tasks = (pairs.select(F.col("low").alias("slab"), "low", "high", F.lit(0).alias("side"))
             .unionByName(pairs.select(F.col("high").alias("slab"), "low", "high", F.lit(1).alias("side"))))
    far = _search(sets.join(small_side(slabs.select("node", "slab")), "node").join(small_side(saved(tasks, "slab-tasks")), "slab"), percent)
    return near.unionByName(far)


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that each row of ``docs`` belongs to.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  A row's
    set holds its distinct shingles of ``width`` words, or all words as one if
    there are fewer.  Rows link when their sets' Jaccard similarity is at least
    ``percent`` percent.  Returns ``doc_id``, the content key, ``n_shingles``,
    ``component_id``, the smallest ``doc_id`` reachable by links, and ``group``, a
    number that tells groups apart even if ids repeat.  A null, empty or blank
    text has an empty set, no group, and links with nothing, also not with its like.
    """
    stored = docs.select("doc_id", *row_key("doc_id", "text"), _shingle_set(width).alias("_set"))
    n = F.size("_set")
    low = F.filter("_set", lambda h: h < COUNTED_BELOW)
    fingerprints = stored.select(
        "doc_id", "key_a", "key_b", n.alias("n_shingles"), F.xxhash64("_set").alias("set_a"),
        F.xxhash64(F.lit(3), "_set").alias("set_b"), low.alias("low")).withColumn("node", F.monotonically_increasing_id())
    with saved_meanwhile(fingerprints, "shingles") as fingerprints:
        table = saved(fingerprints.drop("low"), "shingle-counts")
        filled = table.filter("n_shingles > 0")
        # The first row of each distinct set stands for it.
        groups = saved(filled.groupBy("set_a", "set_b").agg(F.min("node").alias("first"), F.min("doc_id").alias("least_id"),
                                                            F.count(F.lit(1)).alias("n")), "distinct-sets")
        repeats = (filled.select("node", "set_a", "set_b").join(groups.filter("n > 1"), ["set_a", "set_b"])
                   .filter("node <> first").select("node"))
        sets = fingerprints.filter("n_shingles > 0").join(small_side(saved(repeats, "repeats")), "node", "left_anti")
        possible = saved(_with_possible_links(sets, percent), "possible-links")
    wanted = (table.select("node", "key_a", "key_b").join(small_side(possible), "node")
              .join(groups.select(F.col("first").alias("node"), (F.col("n") > 1).alias("several")), "node"))
    with saved_meanwhile(_whole_sets(docs, saved(wanted, "compared"), width), "shingle-sets") as sets:
        links = _linked_sets(sets, saved(_shared_prefixes(sets, percent), "prefixes"), percent)
    linked = connected_components(links).select(F.col("node").alias("first"), "component")
    named = groups.join(linked, "first", "left").withColumn("component", F.coalesce("component", "first"))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = saved(named.join(least, "component").select(F.col("set_a").alias("_a"), F.col("set_b").alias("_b"), "component_id",
                                                        F.col("component").alias("group")), "named-sets")
    return (table.join(small_side(named), (F.col("set_a") == F.col("_a")) & (F.col("set_b") == F.col("_b"))
                       & (F.col("n_shingles") > 0), "left")
            .select("doc_id", "key_a", "key_b", F.col("n_shingles").cast("long").alias("n_shingles"),
                    F.when(F.col("group").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "group"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that of the smallest id; columns unchanged.

    Rows without words are groups of one and all stay.
    """
    groups = saved(near_duplicate_groups(docs, width, percent), "near-duplicates")
    alone = (groups.filter("group IS NULL").groupBy("key_a", "key_b")
             .agg(F.count(F.lit(1)).alias("copies")))
    best = (groups.filter("group IS NOT NULL").groupBy("group")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key_a", "key_b")).alias("_best"))
            .select("_best.key_a", "_best.key_b", F.lit(1).alias("copies")))
    rows = groups.groupBy("key_a", "key_b").agg(F.count(F.lit(1)).alias("n_rows"))
    plan = rows.join(alone.unionByName(best), ["key_a", "key_b"])
    return with_copies(docs, saved(plan, "kept-documents"), ["doc_id", "text"])
