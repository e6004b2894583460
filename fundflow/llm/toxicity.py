"""Toxic passages by maximum-scoring segments.

A token's score is the logarithm of how much likelier it is in toxic documents
than in clean ones.  Both frequencies are smoothed by a Dirichlet prior with
the corpus's own frequencies, so rare tokens score near nothing.  A word is
also known by its first letters, which carries over to inflected and compound
forms that no labelled document holds.

Every maximal segment of a text whose scores add up to more than those of any
extension or part is found in one linear scan.  How high segments score by
chance is learned from clean documents: the highest of many random segments
follows an extreme-value distribution, whose parameters are fitted to the best
segment of each clean document relative to its length.  The passages that are
improbable by that measure are the toxic ones, and the document's score is the
probability that its evidence is not chance.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm.text import let, saved, shingle_hashes, small_side, words

# The scan runs on executors; ship it by value so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN = re.compile(r"\w+")
# Lengths of the word beginnings that are scored beside whole words.
STEMS = (4, 5)
# MinHash values that near copies have in common.
SKETCH = 4


def _forms(word):
    """The whole word, marked by a final space, and its beginnings."""
    return F.array(F.concat(word, F.lit(" ")), *[F.substring(word, 1, n) for n in STEMS])


# Score of a token without a form of its own: what ends a passage when toxic words get far apart.
OTHER = -0.1


def learn_scores(texts: DataFrame, prior: float = 50.0, min_documents: int = 5) -> tuple[dict[str, float], float]:
    """Scores of word forms, and the score of any other token.

    ``texts`` has ``text`` and ``toxic`` (0 or 1).  A form counts once per
    document.  Forms are kept if they occur in ``min_documents`` documents and
    their log-odds lie further above zero, in standard errors, than the highest
    of as many forms would by chance.  Those are few, as toxic language is, and
    the number of texts bounds them.
    """
    found = texts.select("toxic", F.explode(F.array_distinct(F.flatten(F.transform(
        F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), 0), _forms)))).alias("form"))
    counts = found.groupBy("form").agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")).filter(
        F.col("n") >= min_documents)
    totals = texts.agg(F.sum("toxic").alias("nt"), F.count(F.lit(1)).alias("nd")).first()
    toxic, documents = totals["nt"] or 0, totals["nd"] or 0
    if not toxic or toxic == documents:
        return {}, OTHER
    # Of the prior's documents, as many hold the form as in the whole corpus.
    share = F.col("n") / documents
    in_toxic = (F.col("t") + prior * share) / (toxic + prior)
    in_clean = (F.col("n") - F.col("t") + prior * share) / (documents - toxic + prior)
    score = F.log(in_toxic / in_clean)
    error = F.sqrt(1 / (F.col("t") + prior * share) + 1 / (F.col("n") - F.col("t") + prior * share))
    counts = saved(counts, "word-forms")
    chance = math.sqrt(2 * math.log(max(2, counts.count())))
    forms = counts.select("form", score.alias("score"), (score / error).alias("z")).filter(F.col("z") >= chance).toPandas()
    return dict(zip(forms["form"], forms["score"].astype(float))), OTHER


def segments(scores: list[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first token, last token, score).

    ``scores`` has the tokens with positive scores by position; every token
    between them scores ``other``, which is negative.  Linear in their number:
    a new token joins earlier candidates while that raises their score.
    """
    # First and last token, totals before and after, and the nearest earlier one with a lower total before.
    found: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for position, score in scores:
        total += other * (position - at)
        first, before = position, total
        total += score
        at = position + 1
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                found.append((first, position, before, total, j))
                break
            first, _, before, _, earlier = found[j]
            del found[j:]
            j = earlier
    return [(first, last, after - before) for first, last, before, after, _ in found]


class Scanner:
    """Finds the scoring segments of texts; remembers the score of each word it has met."""

    def __init__(self, scores: dict[str, float], other: float):
        self.scores, self.other, self.known = scores, other, {}

    def _score(self, word: str) -> float:
        get = self.scores.get
        score = max(get(word + " ", 0.0), *[get(word[:n], 0.0) for n in STEMS])
        if len(self.known) > 500_000:
            self.known.clear()
        self.known[word] = score
        return score

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int, float]], list[tuple[int, int]]]:
        """Number of tokens, the segments, and each segment's character span."""
        lower = (text or "").lower()
        tokens = TOKEN.findall(lower)
        known = self.known
        found = [known[w] if w in known else self._score(w) for w in tokens]
        best = segments([(i, s) for i, s in enumerate(found) if s > 0], self.other)
        if not best:
            return len(tokens), [], []
        ends = [m.span() for m in TOKEN.finditer(lower)]
        return len(tokens), best, [(ends[a][0], ends[b][1]) for a, b, _ in best]


def scan_texts(docs: DataFrame, scores: dict[str, float], other: float, *keep: str) -> DataFrame:
    """``n_tokens`` and ``passages`` (start, end, score) for each row; the columns named in ``keep`` stay."""
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(shared.value, other)
        for batch in batches:
            rows = [scanner.scan(t) for t in batch.column("text").to_pylist()]
            passages = [[{"start": a, "end": b, "score": s} for (_, _, s), (a, b) in zip(best, spans)]
                        for _, best, spans in rows]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in keep], pa.array([n for n, _, _ in rows], pa.int64()),
                 pa.array(passages, pa.list_(passage))], names=[*keep, "n_tokens", "passages"])

    kept = docs.select(*keep, "text")
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema if f.name in keep)
    return kept.mapInArrow(run, f"{fields}n_tokens long, passages array<struct<start: long, end: long, score: double>>")


def calibrate(scanned: DataFrame) -> tuple[float, float]:
    """Scale and location of the extreme-value distribution of chance segments.

    ``scanned`` holds scanned clean documents.  Their best segment less the
    logarithm of their length over the scale follows a Gumbel distribution;
    its parameters come from the median and the 99th percentile, which single
    mislabelled documents don't move.
    """
    best = F.coalesce(F.array_max(F.transform("passages", lambda p: p["score"])), F.lit(0.0))
    row = scanned.filter("n_tokens > 0").agg(F.percentile_approx(best, [0.5, 0.99], 10_000).alias("best"),
                                              F.percentile_approx(F.log("n_tokens"), 0.5, 10_000).alias("length")).first()
    if row["best"] is None:
        return 1.0, 0.0
    middle, high = row["best"]
    # Quantiles of the standard Gumbel distribution.
    quantile = lambda q: -math.log(-math.log(q))
    scale = (quantile(0.99) - quantile(0.5)) / max(high - middle, 1.0)
    return scale, scale * middle - quantile(0.5) - row["length"]


def _mixed(seed: int):
    return lambda h: F.xxhash64(h, F.lit(seed))


def without_near_copies(texts: DataFrame) -> DataFrame:
    """One text of each class and MinHash sketch: copies would make any of their words look telling.

    ``texts`` has ``text`` and ``toxic``.  Near copies mostly share all of the sketch's
    values, texts with merely a passage in common hardly ever.  The first in text order stays.
    """
    sketch = let(let(words(F.lower("text")), lambda tokens: shingle_hashes(tokens, 5)), lambda hashes: F.array(
        *[F.array_min(F.transform(hashes, _mixed(k))) for k in range(SKETCH)]))
    return texts.groupBy("toxic", sketch.alias("_sketch")).agg(F.min("text").alias("text")).select("text", "toxic")


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 1e-3, max_learning_texts: int = 1_000_000) -> DataFrame:
    """Toxic passages and a score for each row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``toxic`` for the documents to learn from.  Other columns are not read.
    Returns ``doc_id``, ``passages`` (character spans whose score is reached by
    chance with a probability of at most ``threshold``) and ``score``, from 0 to
    1; 0.5 is where the best passages reach that probability.  Texts without
    tokens, and all texts if the labels show only one class, score near 0.  A
    document labelled both ways counts as toxic.  Of more than
    ``max_learning_texts`` different labelled texts, about that many, chosen by
    hash, are learned from; all documents are scored.
    """
    known = (labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").alias("_id"))
             .agg(F.max("toxic").cast("int").alias("toxic")))
    labelled = docs.select("doc_id", "text").join(small_side(saved(known, "toxic-labels")), F.col("doc_id") == F.col("_id"))
    learning = saved(without_near_copies(labelled), "toxic-texts")
    texts = learning.count()
    if texts > max_learning_texts:
        learning = learning.filter(F.pmod(F.xxhash64("text"), F.lit(texts)) < max_learning_texts)
    scores, other = learn_scores(learning)
    scale, location = calibrate(scan_texts(learning.filter("toxic = 0"), scores, other))
    scanned = scan_texts(docs, scores, other, "doc_id")
    # Logarithm of the number of chance segments in a text of this length that score as high.
    expected = lambda s: F.log(F.greatest("n_tokens", F.lit(1))) + location - scale * s
    # All significant passages add to the evidence, each by what it exceeds the threshold.
    limit = math.log(threshold)
    evidence = F.aggregate(F.transform("passages", lambda p: limit - expected(p["score"])), F.lit(0.0),
                           lambda total, x: total + F.greatest(x, F.lit(0.0)))
    best = F.coalesce(F.array_max(F.transform("passages", lambda p: limit - expected(p["score"]))), F.lit(limit))
    margin = F.when(evidence > 0, evidence).otherwise(F.least(best, F.lit(-1e-9)))
    return scanned.select("doc_id", F.filter("passages", lambda p: expected(p["score"]) <= limit).alias("passages"),
                          (1 / (1 + F.exp(-F.greatest(F.lit(-500.0), F.least(margin, F.lit(500.0)))))).alias("score"))
