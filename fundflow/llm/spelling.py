"""Group the spelling variants of a corpus vocabulary.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  At one of the two halves of such a pair nothing changes, so near words share
their first or their last letters.  Each word is sent to the groups of words that
share its halves.  A group's words form an index in which one sorted array of all
word endings answers where a string of letters continues to the left (an FM-index);
the same over reversed words extends to the right.  All words of a group search it
together: they match the half that doesn't change exactly, then go on across the
other one, allowing one error, by narrowing intervals of that array.

Groups are put together into buckets of a bounded size, and a group beyond it is cut
into slabs of which each pair is searched, so no task holds all words with a common
beginning.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.llm.text import ascii_lower, saved, small_side

# The search runs on executors; ship it by value so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words in one bucket on average, and at most in one slab of it.
BUCKET = 40_000
SLAB = 150_000


def letter_runs(text: Column, least: int = 1) -> Column:
    """Maximal runs of at least ``least`` Latin letters, A-Z in lower case; a null text has none."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(f"[a-z\\u00C0-\\u00FF]{{{least},}}"), F.lit(0))


def vocabulary(occurrences: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``, how often ``occurrences`` has it in its column ``word``; rare, short and null words are left out."""
    return (occurrences.select("word").filter(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= min_count))


class WordIndex:
    """FM-index over words given as codes above 0, each followed by a 0."""

    def __init__(self, codes: np.ndarray):
        self.size = n = len(codes)
        self.top = int(codes.max()) + 1
        order = self._sorted_endings(codes)
        before = np.concatenate([[0], codes[:-1]])[order]
        rows = np.argsort(before, kind="stable")
        # Sorted (letter, row) pairs: the place of a pair is where its row goes when the letter is put in front.
        self.steps = before[rows] * n + rows
        self.before = before
        self.word_rows = np.flatnonzero(before == 0)
        word = np.cumsum(codes == 0) - (codes == 0)
        self.words = word[order[self.word_rows]]

    def _sorted_endings(self, codes: np.ndarray) -> np.ndarray:
        """Positions in the order of the letters that follow up to the word's end; ties by position."""
        n, bits = self.size, max(1, self.top.bit_length())
        width = 62 // bits
        padded = np.concatenate([codes, np.zeros(width, dtype=np.int64)])
        key, open_ = np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
        for k in range(width):
            letters = padded[k:k + n]
            open_ &= letters > 0
            key = (key << bits) | np.where(open_, letters, 0)
        while True:
            order = np.argsort(key, kind="stable")
            same = (key[order][1:] == key[order][:-1]) & open_[order][1:]
            rank = np.empty(n, dtype=np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(~same)])
            if not same.any():
                return order
            after = np.minimum(np.arange(n) + width, n - 1)
            key = rank * n + np.where(open_, rank[after], 0)
            open_ &= open_[after]
            width *= 2

    def extend(self, letters: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of rows after putting a letter in front of each interval's string."""
        return np.searchsorted(self.steps, letters * self.size + low), np.searchsorted(self.steps, letters * self.size + high)

    def other_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (interval number, letter) that can be put in front.

        The intervals belong to strings of one length, so different ones don't overlap and are looked at once.
        """
        spans, which = np.unique(low * (self.size + 1) + high, return_inverse=True)
        first, last = np.divmod(spans, self.size + 1)
        lengths = last - first
        rows = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        pairs = np.unique(np.repeat(np.arange(len(spans)), lengths) * self.top + self.before[rows])
        span, letter = np.divmod(pairs[pairs % self.top > 0], self.top)
        starts = np.searchsorted(span, np.arange(len(spans) + 1))
        counts = np.diff(starts)[which]
        picks = np.repeat(starts[which] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(np.arange(len(low)), counts), letter[picks]

    def near(self, codes: np.ndarray, ends: np.ndarray, lengths: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) pairs where replacing or deleting one letter of the query gives the word.

        Query i is ``codes`` up to ``ends[i]``; its last ``exact[i]`` letters stay as they are.
        """
        found = []
        q, low, high = np.arange(len(ends)), np.zeros(len(ends), dtype=np.int64), np.full(len(ends), len(self.words))
        eq, elow, ehigh = q[:0], low[:0], high[:0]
        for t in range(1, int(lengths.max(initial=0)) + 1):
            free = exact[q] < t
            fq, flow, fhigh = q[free], low[free], high[free]
            i, letter = self.other_letters(flow, fhigh)
            changed = letter != codes[ends[fq[i]] - t]
            i, letter = i[changed], letter[changed]
            rlow, rhigh = self.extend(letter, flow[i], fhigh[i])
            elow, ehigh = self.extend(codes[ends[eq] - t], elow, ehigh)
            low, high = self.extend(codes[ends[q] - t], low, high)
            eq = np.concatenate([eq, fq[i], fq])
            elow, ehigh = np.concatenate([elow, rlow, flow]), np.concatenate([ehigh, rhigh, fhigh])
            done = (lengths[eq] == t) & (elow < ehigh)
            at = np.searchsorted(self.word_rows, elow[done])
            hit = np.append(self.word_rows, self.size)[at] < ehigh[done]
            found.append((eq[done][hit], self.words[at[hit]]))
            go = (lengths[eq] > t) & (elow < ehigh)
            eq, elow, ehigh = eq[go], elow[go], ehigh[go]
            go = (lengths[q] > t) & (low < high)
            q, low, high = q[go], low[go], high[go]
        return (np.concatenate([a for a, _ in found] or [q]), np.concatenate([b for _, b in found] or [q]))


def near_in_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Near pairs of a group; ``rows`` has ``word``, ``n``, ``side``, ``exact``, ``query`` and ``member``."""
    words = rows["word"].tolist()
    if rows["side"].iat[0] == 1:
        words = [w[::-1] for w in words]
    letters = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), dtype="<u4")
    known, codes = np.unique(letters, return_inverse=True)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    query, member = np.flatnonzero(rows["query"]), np.flatnonzero(rows["member"])
    if not len(query) or not len(member):
        return pd.DataFrame({"word": [], "near": [], "near_n": []})
    index = WordIndex(codes[np.repeat(rows["member"].to_numpy(), lengths + 1)])
    a, b = index.near(codes, ends[query], lengths[query], rows["exact"].to_numpy()[query])
    a, b = query[a], member[b]
    # A word finds its shorter neighbours; those learn of it here.
    longer = lengths[a] > lengths[b]
    a, b = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
    word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
    return pd.DataFrame({"word": word[a], "near": word[b], "near_n": n[b]}).drop_duplicates()


def near_words(words: DataFrame, bucket: int = BUCKET, slab: int = SLAB) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of near words; ``words`` is stored and has distinct ``word`` and their ``n``."""
    length = F.length("word")
    # Pairs whose longer word has ``size`` letters share the first half of them or the rest.
    def halves(size: Column) -> list[Column]:
        first = F.floor(size / 2).cast("int")
        last = size - first
        return [F.struct(F.lit(0).alias("side"), size.alias("size"), last.alias("exact"), F.expr("word").substr(length - last + 1, last).alias("half")),
                F.struct(F.lit(1).alias("side"), size.alias("size"), first.alias("exact"), F.expr("word").substr(F.lit(1), first).alias("half"))]

    buckets = max(1, math.ceil(4 * words.count() / bucket / 2))
    placed = (words.filter(length > 1).select("word", "n", F.explode(F.array(*halves(length), *halves(length + 1))).alias("h"))
              .select("word", "n", "h.side", "h.exact", (length == F.col("h.size")).alias("own"),
                      F.pmod(F.xxhash64("h.size", "h.half"), F.lit(buckets)).alias("bucket")))
    sizes = (placed.groupBy("side", "bucket").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.col("side").alias("_side"), F.col("bucket").alias("_bucket"), F.ceil(F.col("rows") / slab).cast("int").alias("slabs"))
             .filter("slabs > 1"))
    placed = placed.join(small_side(saved(sizes, "large-buckets")), (F.col("side") == F.col("_side")) & (F.col("bucket") == F.col("_bucket")), "left")
    slabs = F.coalesce("slabs", F.lit(1))
    mine = F.pmod(F.xxhash64("word"), slabs).cast("int")
    every = F.sequence(F.lit(0), slabs - 1)

    def part(asking: Column, asked: Column, query: Column, member: Column) -> Column:
        return F.struct(asking.alias("asking"), asked.alias("asked"), query.alias("query"), member.alias("member"))

    roles = F.concat(F.transform(every, lambda k: part(mine, k, F.col("own"), k == mine)),
                     F.transform(F.filter(every, lambda k: k != mine), lambda k: part(k, mine, F.lit(False), F.lit(True))))
    dealt = placed.select("word", "n", "side", "exact", "bucket", F.inline(roles)).filter("query OR member")
    pairs = (dealt.groupBy("side", "bucket", "asking", "asked")
             .applyInPandas(near_in_group, "word string, near string, near_n long"))
    return pairs.distinct()


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual form of each word of a vocabulary (``word``, distinct and not null, and its count ``n``).

    ``form`` is the most frequent near word (of equals the first in code-point order)
    if it occurs at least ``ratio`` times as often, else null.  ``root`` is where
    following the forms ends, the word itself if it has none.  ``n_near`` counts the
    near words, and ``form_n`` is how often the form occurs.  An empty vocabulary gives no rows.
    """
    words = saved(words.select("word", "n"), "vocabulary")
    best = near_words(words).groupBy(F.col("word").alias("_word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    formed = saved(words.join(best, F.col("word") == F.col("_word"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    # Counts grow by ``ratio`` with each form, so chains are short; each round doubles how far they were followed.
    links = saved(formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = links.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        step = links.join(further, F.col("root") == F.col("_word"), "left")
        if step.filter("_root IS NOT NULL").isEmpty():
            break
        links = saved(step.select("word", F.coalesce("_root", "root").alias("root")), "roots")
    ends = links.select(F.col("word").alias("_word"), "root")
    return (formed.join(ends, F.col("word") == F.col("_word"), "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
