"""Tokens of each section of a document, counted in the encoding of the whole.

Encoding sections one by one gives other tokens than the whole text has, and
counts that don't add up.  Here each text is encoded once, and every token goes
to the section that holds its start: the character after a leading white space
if the token has more than one, else its only character.  So a token that
crosses a border counts once, and a document's sections sum up to its tokens.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from fundflow.llm.encoding import Encoder, shared_encoder

# Counting runs on executors; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def section_tokens(encoder: Encoder, text: str, end: str = "\n") -> tuple[list[int], np.ndarray]:
    """Length in characters and tokens of each section; ``end`` belongs to the section that it ends."""
    sections = text.split(end)
    lengths = [len(s) + len(end) for s in sections]
    lengths[-1] -= len(end)
    # Token starts joined with the intervals of the sections, both in order.
    owner = np.searchsorted(np.cumsum(lengths), encoder.starts(text), side="right")
    return lengths, np.bincount(owner, minlength=len(sections))


def count_tokens(docs: DataFrame, tokenizer: str, end: str = "\n") -> DataFrame:
    """``doc_id``, ``section`` (from 0), ``n_chars`` and ``n_tokens`` for each section of each row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  A null or
    empty text is one section without characters or tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer, offsets=True)
        for batch in batches:
            counted = [section_tokens(encoder, text or "", end) for text in batch.column("text").to_pylist()]
            if not counted:
                continue
            sizes = [len(lengths) for lengths, _ in counted]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                 pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])),
                 pa.array(np.concatenate([lengths for lengths, _ in counted]).astype(np.int64)),
                 pa.array(np.concatenate([tokens for _, tokens in counted]).astype(np.int64))],
                names=["doc_id", "section", "n_chars", "n_tokens"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, section int, n_chars long, n_tokens long")
