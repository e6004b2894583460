"""Licence notices in documents: MinHash bands over overlapping text windows, then exact containment.

Notices are matched by their five-word shingles.  For each power of two there
are windows of that many shingles, starting every half window.  A notice is
sought by the longest window that is sure to fit into any whole occurrence of
it; such a window holds more than a third of the notice's shingles.  Each of
``BANDS`` hash functions therefore gives window and notice the same minimum
with a probability above 1/3, and a notice is missed by all of them with one
below (2/3)^24, or 1 in 16,000.  Bands are one hash wide: wider ones would miss
more, and what they would spare is little, as a shared minimum already means a
shared shingle.

A retrieved notice counts if the words around the window hold at least
``min_containment`` of its shingles.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm.text import NOT_ALPHANUMERIC, ascii_lower, let, shingle_hashes, words

# The search runs on executors; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 5
BANDS = 24

BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met")
BSD_CLAUSES = [
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."]


def _bsd(clauses: int) -> list[str]:
    """The licence with its first clauses, with and without their numbers."""
    chosen = BSD_CLAUSES[:clauses]
    return [" ".join([BSD_TERMS, *listed, "THIS SOFTWARE IS PROVIDED BY"])
            for listed in (chosen, [f"{i}. {clause}" for i, clause in enumerate(chosen, 1)])]


ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ECLIPSE = "This program and the accompanying materials are made available under the terms of the Eclipse Public License "

# Notices by which files state their licence, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"],
    # The opening sentence alone does not tell which.
    "BSD": [BSD_TERMS],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", *_bsd(2)],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", *_bsd(3)],
    "ISC": [
        "Licensed under the ISC License",
        ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies."],
    "0BSD": [ISC_GRANT + ". THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"],
    "AGPL-3.0": [
        "licensed under the GNU Affero General Public License, version 3",
        "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "LGPL-3.0": [
        "licensed under the GNU Lesser General Public License, version 3",
        "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "LGPL-2.1": [
        "licensed under the GNU Lesser General Public License, version 2.1",
        "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"],
    "GPL-3.0": [
        "licensed under the GNU General Public License, version 3",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "GPL-2.0": [
        "licensed under the GNU General Public License, version 2",
        "GNU General Public License as published by the Free Software Foundation; either version 2 of the License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC0-1.0": ["Licensed under CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"],
    "EPL-2.0": [ECLIPSE + "2.0", ECLIPSE + "v2.0", ECLIPSE + "v. 2.0"],
    "EPL-1.0": [ECLIPSE + "v1.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software."],
    "CDDL-1.0": ["The contents of this file are subject to the terms of the Common Development and Distribution License"],
    "EUPL-1.2": ["Licensed under the EUPL, Version 1.2"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}


def _shingles(text: str):
    return let(words(ascii_lower(F.col(text)), NOT_ALPHANUMERIC), lambda tokens: shingle_hashes(tokens, SHINGLE))


class NoticeSearch:
    """Finds notices, given as arrays of shingle hashes, in texts given likewise."""

    def __init__(self, notices: list[tuple[str, np.ndarray]], min_containment: float, bands: int = BANDS, seed: int = 7):
        self.notices, self.min_containment = [(name, np.unique(s), len(s)) for name, s in notices], min_containment
        random = np.random.default_rng(seed)
        self.factors = random.integers(1, 1 << 63, bands, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        # By window length, for each band: the notices' minima, whose they are, and which low 16 bits they have.
        self.levels: dict[int, list[int]] = {}
        for i, (_, _, n) in enumerate(self.notices):
            window = 1
            while 3 * window - 1 <= n:
                window *= 2
            self.levels.setdefault(window, []).append(i)
        self.minima = {w: [self._minima(ids, f) for f in self.factors] for w, ids in self.levels.items()}

    def _minima(self, ids: list[int], factor: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        minima = np.array([self._hash(self.notices[i][1], factor).min() for i in ids])
        marks = np.zeros(1 << 16, dtype=bool)
        marks[minima.astype(np.uint16)] = True
        return minima, np.array(ids), marks

    @staticmethod
    def _hash(shingles: np.ndarray, factor: np.uint64) -> np.ndarray:
        mixed = shingles.view(np.uint64) * factor
        return (mixed ^ (mixed >> np.uint64(32))) * factor

    def candidates(self, shingles: np.ndarray) -> set[tuple[int, int]]:
        """Places and notices with a shared band; a place is where the window starts."""
        found = set()
        for factor in self.factors:
            blocks, size = self._hash(shingles, factor), 1
            for window in range(max(self.levels).bit_length()):
                length = 1 << window
                # Blocks are half a window long, except for windows of one shingle.
                while size < max(1, length // 2):
                    if len(blocks) % 2:
                        blocks = np.append(blocks, blocks[-1])
                    blocks = np.minimum(blocks[::2], blocks[1::2])
                    size *= 2
                if length not in self.levels:
                    continue
                mins = blocks if length == 1 or len(blocks) < 2 else np.minimum(blocks[:-1], blocks[1:])
                wanted, owners, marks = self.minima[length][int(np.flatnonzero(self.factors == factor)[0])]
                # The low bits rule out nearly all places, however many notices there are.
                for at in np.flatnonzero(marks[mins.astype(np.uint16)]).tolist():
                    found.update((at * size, int(i)) for i in owners[wanted == mins[at]])
        return found

    def search(self, shingles: np.ndarray, begins: np.ndarray) -> list[tuple[int, str, int, int, float]]:
        """Text number, notice, first and last shingle and containment of each match.

        ``shingles`` holds several texts one after the other, ``begins`` where each
        begins and the last ends.  Of overlapping matches the one with the most
        shingles stays: relatives share much of their text.
        """
        matches = {}
        for at, i in self.candidates(shingles):
            name, notice, n = self.notices[i]
            text = int(np.searchsorted(begins, at, side="right")) - 1
            # Windows may reach over the border of two texts.
            for t in {text, min(text + 1, len(begins) - 2)}:
                low, high = max(at - n, int(begins[t])), min(at + 2 * n, int(begins[t + 1]))
                places = np.flatnonzero(np.isin(shingles[low:high], notice)) + low if low < high else []
                if not len(places):
                    continue
                held = len(np.unique(shingles[places]))
                if held >= self.min_containment * len(notice):
                    match = t, name, int(places[0] - begins[t]), int(places[-1] - begins[t])
                    matches[match] = max(matches.get(match, (0, 0.0)), (held, held / len(notice)))
        kept: list[tuple[int, str, int, int, float]] = []
        for (t, name, first, last), (_, part) in sorted(
                matches.items(), key=lambda m: (m[0][0], -m[1][0], -m[1][1], m[0][2] - m[0][3], m[0][1:])):
            own = len(kept)
            while own and kept[own - 1][0] == t:
                own -= 1
            if not any(first <= k[3] and last >= k[2] for k in kept[own:]):
                kept.append((t, name, first, last, part))
        return kept


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, min_containment: float = 0.8) -> DataFrame:
    """A row for each licence notice found in ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Returns
    ``doc_id``, ``license``, ``first_word`` and ``last_word`` (positions from 0
    among the text's words) and ``containment``.  Null and empty texts hold none.
    """
    given = docs.sparkSession.createDataFrame([(k, n) for k, texts in notices.items() for n in texts], "name string, notice string")
    templates = [(r[0], np.array(r[1], dtype=np.int64)) for r in given.select("name", _shingles("notice")).collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NoticeSearch(templates, min_containment)
        for batch in batches:
            lists = batch.column("shingles")
            # A few texts at a time keep the hashes in the processor's cache.
            for first in range(0, len(lists), 100):
                part = lists.slice(first, 100)
                begins = part.offsets.to_numpy()
                shingles = part.values.to_numpy(zero_copy_only=False)[begins[0]:begins[-1]]
                if not len(shingles):
                    continue
                found = search.search(shingles, begins - begins[0])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([first + m[0] for m in found], pa.int64())),
                     pa.array([m[1] for m in found], pa.string()), pa.array([m[2] for m in found], pa.int64()),
                     pa.array([m[3] + SHINGLE - 1 for m in found], pa.int64()), pa.array([m[4] for m in found], pa.float64())],
                    names=["doc_id", "license", "first_word", "last_word", "containment"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), _shingles("text").alias("shingles")).mapInArrow(
        run, "doc_id long, license string, first_word long, last_word long, containment double")
