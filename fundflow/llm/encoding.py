"""Tokenization of whole texts with a tokenizer file of the ``tokenizers`` library.

The library spends most of its time on words it has met before.  A text is
therefore cut where its byte-level pre-tokenizer always starts a new piece,
before a space that follows a visible character, and each distinct piece is
encoded once per worker process.  The ids are those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
import string
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle

# Encoding runs on executors; ship it by value so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKENIZER_FILE = "byte_bpe_50k.json"
# Pieces remembered at a time, about 200 MB.
MAX_PIECES = 1_000_000
# Bytes of text encoded at a time; what is held while their ids are put in order takes some 15 times as much.
MAX_BYTES = 2_000_000
BEFORE_WORD = re.compile(r"(?<=\S)(?= )")
# How a byte-level pre-tokenizer splits text, and the characters that stand for bytes in its vocabulary:
# printable ones for themselves, the others numbered from 256.
TOKEN_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
STAND_INS = {b: chr(b) for b in PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - PRINTABLE))}
# The same, with each line end set apart.
TRANSLATED = STAND_INS | {10: f"\n{STAND_INS[10]}\n"}
# Characters that end a word and are a token word of their own if nothing follows them.
MARKS = frozenset(string.punctuation)
# A space within or at the end of a run of white space does not start a piece.
INNER_SPACE = re.compile(r"\s (?:\s|$)")
# The same for Arrow, whose \s knows fewer characters.
ARROW_INNER_SPACE = r"{0} (?:{0}|$)".format(r"[\t-\r\x1c-\x1f\x{85}\pZ]")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Encoder:
    """Encodes texts; ``offsets`` keeps where in the text each token starts."""

    def __init__(self, path: str, offsets: bool = False):
        from tokenizers import Tokenizer, pre_tokenizers
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        if not isinstance(self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel):
            raise ValueError(f"not a byte-level tokenizer: {path}")
        self.offsets = offsets
        # Encodes words that are split and written in stand-ins already.
        self.by_word = Tokenizer(self.tokenizer.model)
        self.by_word.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        self.line_end = self.tokenizer.token_to_id(STAND_INS[10])
        self.words: dict[str, bytes] = {}
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}

    def _learn(self, pieces: set[str], known: dict[str, bytes], before: str) -> None:
        # Pieces that may follow each other as they do in a text are encoded in one go.
        joined = [p for p in pieces if p and not p[-1].isspace() and (before or p[0] == " ") and "<|" not in p]
        for piece in pieces.difference(joined):
            text = before + piece
            known[piece] = self._all(text, self.tokenizer.encode(text, add_special_tokens=False)).astype("<i4").tobytes()
        if joined and not self.offsets:
            self._learn_words(joined, known, before)
        elif joined:
            text = before + before.join(joined)
            encoded = self.tokenizer.encode(text, add_special_tokens=False)
            places = np.zeros(len(joined) + 1, dtype=np.int64)
            np.cumsum(np.fromiter(map(len, joined), dtype=np.int64, count=len(joined)) + len(before), out=places[1:])
            starts = np.fromiter((a for a, _ in encoded.offsets), dtype=np.int64, count=len(encoded))
            edges = np.searchsorted(starts, places)
            value = self._all(text, encoded)
            value -= np.repeat(places[:-1], np.diff(edges))
            stored, cuts = value.astype("<i4").tobytes(), (4 * edges).tolist()
            known.update(zip(joined, [stored[a:b] for a, b in zip(cuts, cuts[1:])]))

    def _learn_words(self, pieces: list[str], known: dict[str, bytes], before: str) -> None:
        """Put pieces together from their words, such as a word and the full stop after it; only new words are encoded."""
        plain, marked, mixed = [], [], []
        for p in pieces:
            if p.isalpha():
                plain.append(p)
            elif p[-1] in MARKS and p[:-1].isalpha():
                marked.append(p)
            else:
                mixed.append((p, TOKEN_WORDS.findall(before + p)))
        # Most words before a mark are known as pieces of their own.
        plain += {p[:-1] for p in marked}.difference(known).difference(plain)
        if len(self.words) > MAX_PIECES // 4:
            self.words.clear()
        new = {*[w for _, words in mixed for w in words], *[p[-1] for p in marked]}.difference(self.words)
        for word in [w for w in new if "\n" in w]:
            new.remove(word)
            self.words[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<i4").tobytes()
        alone = [*[before + p for p in plain], *new]
        if alone:
            # Line ends, of which no word has any, become a token of their own that shows where words end.
            text = "\n".join(alone).encode().decode("latin-1").translate(TRANSLATED)
            ids = np.array(self.by_word.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<i4")
            ends = 4 * np.flatnonzero(ids == self.line_end)
            stored, starts, ends = ids.tobytes(), [0, *(ends + 4).tolist()], [*ends.tolist(), 4 * len(ids)]
            values = [stored[a:b] for a, b in zip(starts, ends)]
            known.update(zip(plain, values))
            self.words.update(zip(alone[len(plain):], values[len(plain):]))
        known.update([(p, known[p[:-1]] + self.words[p[-1]]) for p in marked])
        known.update([(p, b"".join([self.words[w] for w in words])) for p, words in mixed])

    def _all(self, text: str, encoded) -> np.ndarray:
        if not self.offsets:
            return np.array(encoded.ids, dtype=np.int64)
        # A token starts at its first visible character.
        return np.array([a + (b - a > 1 and text[a].isspace()) for a, b in encoded.offsets], dtype=np.int64)

    def _values(self, pieces: list[str], known: dict[str, bytes], before: str) -> list[bytes]:
        if len(known) > MAX_PIECES:
            known.clear()
        values = list(map(known.get, pieces))
        if None in values:
            self._learn({p for p, value in zip(pieces, values) if value is None}, known, before)
            values = [known[p] if value is None else value for p, value in zip(pieces, values)]
        return values

    def _pieces(self, text: str) -> tuple[list[str], str]:
        if INNER_SPACE.search(text):
            return BEFORE_WORD.split(text), ""
        return text.split(" "), " "

    def ids(self, text: str) -> np.ndarray:
        """Token ids of ``text``."""
        pieces, before = self._pieces(text)
        values = self._values(pieces[:1], self.first, "")
        values += self._values(pieces[1:], self.later if before else self.first, before)
        return np.frombuffer(b"".join(values), dtype="<i4")

    def all_ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each of ``texts``, none of them null; a piece that many texts share is looked up once."""
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(texts):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + MAX_BYTES, side="right")))
            yield from self._ids_together(texts[first:last])
            first = last

    def _ids_together(self, texts: pa.Array) -> Iterator[np.ndarray]:
        split = pc.split_pattern(texts, " ")
        bounds = split.offsets.to_numpy()
        pieces = split.flatten().dictionary_encode()
        later = self._values(pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), self.later, " ")
        # No space comes before the first piece of a text, so it has a value of its own.
        places = pieces.indices.to_numpy().copy()
        places[bounds[:-1]] = np.arange(len(later), len(later) + len(texts))
        first = split.flatten().take(split.offsets[:-1]).to_numpy(zero_copy_only=False).tolist()
        values = later + self._values(first, self.first, "")
        lengths = np.fromiter(map(len, values), dtype=np.int64, count=len(values)) // 4
        counts = lengths[places]
        ends = np.cumsum(counts)
        # Where each id of the texts stands among those of the distinct pieces.
        source = np.repeat((np.cumsum(lengths) - lengths)[places] - ends + counts, counts)
        source += np.arange(len(source))
        ids = np.frombuffer(b"".join(values), dtype="<i4")[source]
        cuts = np.append(0, ends)[bounds].tolist()
        inner_spaces = pc.match_substring_regex(texts, ARROW_INNER_SPACE).to_pylist()
        for text, a, b, inner_space in zip(texts, cuts, cuts[1:], inner_spaces):
            yield self.ids(text.as_py()) if inner_space else ids[a:b]

    def starts(self, text: str) -> np.ndarray:
        """Character position at which each token of ``text`` starts."""
        pieces, before = self._pieces(text)
        values = self._values(pieces[:1], self.first, "")
        values += self._values(pieces[1:], self.later if before else self.first, before)
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)) + len(before)
        lengths[0] -= len(before)
        counts = np.fromiter(map(len, values), dtype=np.int64, count=len(values)) // 4
        return np.frombuffer(b"".join(values), dtype="<i4") + np.repeat(np.cumsum(lengths) - lengths, counts)


def shared_encoder(path: str, offsets: bool = False) -> Encoder:
    """The encoder of this worker process, which serves many tasks in turn."""
    encoders = vars(sys).setdefault("_text_encoders", {})
    if (path, offsets) not in encoders:
        encoders[path, offsets] = Encoder(path, offsets)
    return encoders[path, offsets]
