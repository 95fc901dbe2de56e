"""Byte-pair encoding with a tokenization automaton.

The automaton's states are tokens and its arcs say which token may follow which in a correct
encoding.  It starts with single bytes, where every byte may follow every other.  Each merge of
``u`` and ``v`` adds a gadget: the arc from ``u`` to ``v`` goes, and the merged token can be
entered wherever ``u`` could and left wherever ``v`` could.  All arcs of 50,000 merges would not
fit in memory, so an arc is worked out from the gadgets when it is first asked for and kept in
a table.  Every word has exactly one path through the automaton; encoding looks for it from left
to right and takes the longest token that may follow.  Decoding writes out the labels of the arcs
taken.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from folioscope.llm.storage import shared
from folioscope.llm.text import slices

# How byte-level vocabularies split a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Entries kept in a task's tables of encoded words and of arcs before they are begun anew.
TABLE_ENTRIES = 200_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Token labels, merges and special tokens of a byte-level vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        if stored["pre_tokenizer"]["type"] != "ByteLevel" or stored["normalizer"] is not None:
            raise ValueError(f"{path} is no byte-level vocabulary")
        letters = byte_letters()
        ids = stored["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.labels = {i: bytes(letters[c] for c in t) for t, i in ids.items() if t not in self.special}
        self.labels |= {i: t.encode() for t, i in self.special.items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]


class Automaton:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self.labels = vocabulary.labels
        self.born = {}  # merge that makes a token; single bytes are there from the start
        self.halves = {}
        self.removed = {}  # merge that removes an arc
        for step, (u, v, token) in enumerate(vocabulary.merges):
            self.removed[u, v] = step
            self.born[token] = step
            self.halves[token] = (u, v)
        special = set(vocabulary.special.values())
        self.tokens = {label: i for i, label in self.labels.items() if i not in special}
        # One more than the token that each beginning of a label spells, or None if it spells none.
        self.begun = {label[:n]: None for label in self.tokens for n in range(1, len(label))}
        self.begun |= {label: token + 1 for label, token in self.tokens.items()}
        self.arcs: dict[tuple[int, int], bool] = {}

    def follows(self, x: int, y: int) -> bool:
        """Whether token ``y`` may come right after token ``x``."""
        known = self.arcs.get((x, y))
        if known is None:
            if len(self.arcs) >= TABLE_ENTRIES:
                self.arcs.clear()
            known = self.arcs[x, y] = self._inherited(x, y)
        return known

    def _inherited(self, x: int, y: int) -> bool:
        before = len(self.removed) + 1  # only merges up to here count
        while True:
            if self.removed.get((x, y), before) < before:
                return False
            made_x, made_y = self.born.get(x, -1), self.born.get(y, -1)
            if made_x < 0 and made_y < 0:
                return True
            if made_x > made_y:  # the younger token got the arc from its half
                x, before = self.halves[x][1], made_x
            else:
                y, before = self.halves[y][0], made_y + 1

    def encode(self, word: bytes) -> list[int]:
        """The token ids of one word."""
        whole = self.tokens.get(word)
        if whole is not None:
            return [whole]
        begun, arcs, labels = self.begun.get, self.arcs.get, self.labels
        ids: list[int] = []
        left: list[tuple[int, list[int]]] = []  # start of each token taken, and the shorter ones not tried
        start, size = 0, len(word)
        last = None
        while start < size:
            choices = []
            for end in range(start + 1, size + 1):
                token = begun(word[start:end], 0)
                if token:
                    choices.append(token - 1)
                elif token == 0:
                    break
            while True:
                while choices:
                    token = choices.pop()
                    if last is None or (known := arcs((last, token))) or (known is None and self.follows(last, token)):
                        break
                else:  # no token fits here, so an earlier one must be shorter
                    ids.pop()
                    last = ids[-1] if ids else None
                    start, choices = left.pop()
                    continue
                break
            ids.append(token)
            left.append((start, choices))
            last = token
            start += len(labels[token])
        return ids


class Encoded(dict):
    """Little-endian 32-bit ids of words, encoded when first asked for.

    A full table becomes the older one, from which words still in use are taken over.
    """

    def __init__(self, automaton: Automaton) -> None:
        super().__init__()
        self.automaton = automaton
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            tokens = self.automaton.encode(word.encode())
            ids = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(self) >= TABLE_ENTRIES:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the text's token ids as little-endian unsigned 32-bit integers.

    Whole texts are encoded; null counts as empty and gives no ids.  Special tokens written out
    in a text get their own id.  Repeated rows stay repeated; other columns are not read.
    """
    vocabulary = shared(docs.sparkSession, Vocabulary(vocabulary_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary()
        encoded = Encoded(Automaton(known))
        words = regex.compile(WORDS)
        special = {t: np.array([i], "<u4").tobytes() for t, i in known.special.items()}
        marks = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")

        def ids(text: str | None) -> bytes:
            if not text:
                return b""
            if special and marks.search(text):
                parts = marks.split(text)
                return b"".join(chain.from_iterable(
                    [special[p]] if i % 2 else map(encoded.__getitem__, words.findall(p)) for i, p in enumerate(parts)))
            return b"".join(map(encoded.__getitem__, words.findall(text)))

        for whole in batches:
            for batch in slices(whole, "text"):
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array([ids(t.as_py()) for t in batch.column("text")], pa.binary()),
                ], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` with the decoded text added as column ``decoded``; null ids give empty text.

    ``encoded`` holds ``doc_id`` and ``ids`` as :func:`encode_documents` gives them.
    """
    vocabulary = shared(encoded.sparkSession, Vocabulary(vocabulary_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = vocabulary().labels.__getitem__
        for batch in batches:
            texts = [
                b"".join(map(label, np.frombuffer(ids.as_py() or b"", "<u4").tolist())).decode("utf-8", "replace")
                for ids in batch.column("ids")
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())],
                ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded string")
