"""Byte-level BPE by a deterministic automaton over tokens.

The automaton's states are named for the last token read; its arcs carry tokens.
It starts with one state per byte and every arc open. Merges are applied in
order: merging ``u v`` closes the arc ``v`` out of state ``u`` and adds token
``uv``, which may be entered wherever ``u`` may (after that closing) and is left
the way ``v`` was. A text then has exactly one path, and its arcs are the BPE
tokens. Arcs are tabled when first asked for, since most never are.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.sources.tables import read_table

#: The pre-splitting pattern of byte-level vocabularies, as published with GPT-2.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Entries that a worker keeps of each table before it starts anew.
TABLE_SIZE = 600_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if it prints, else the next free one from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Table(dict):
    """A dictionary that computes missing entries."""

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= TABLE_SIZE:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def arc_labels(spec: dict) -> list[bytes]:
    """The bytes that each token stands for, by id."""
    letters = byte_letters()
    labels = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    labels |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [labels.get(i, b"") for i in range(1 + max(labels))]


def emit_labels(labels: list[bytes], ids: list[int]) -> str:
    """The text that a path of tokens spells."""
    return b"".join(map(labels.__getitem__, ids)).decode("utf-8", "replace")


class MergeAutomaton:
    """Encoder compiled from the text of a tokenizer file."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = arc_labels(spec)
        self.closed: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        self.arcs = Table(lambda pair: self.open_before(pair >> 32, pair & 0xFFFFFFFF, len(self.closed)))
        self.tokens = {self.labels[i]: i for i in ids.values() if len(self.labels[i]) == 1}
        for merge in spec["model"]["merges"]:
            self.merge(ids, *(merge.split(" ") if isinstance(merge, str) else merge))
        finder = ahocorasick.Automaton()
        for label, token in self.tokens.items():
            finder.add_word(label.decode("latin-1"), (token, len(label)))
        finder.make_automaton()
        self.scan, self.scan_longest = finder.iter, finder.iter_long
        self.split = regex.compile(SPLIT)
        self.apart = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.crowded = re.compile(r"\s (?:\s|$)|\0")
        self.words = Table(lambda word: np.array(self.encode_word(word.encode()), np.int32).tobytes())
        self.pieces = Table(self.encode_piece)

    def merge(self, ids: dict[str, int], left: str, right: str) -> None:
        """Add one merge to the automaton."""
        u, v, time = ids[left], ids[right], len(self.closed)
        if self.open_before(u, v, time):
            token = ids[left + right]
            self.parts[token] = (time, u, v)
            self.tokens[self.labels[token]] = token
        self.closed[u, v] = time

    def open_before(self, state: int, token: int, time: int) -> bool:
        """Whether ``token`` could follow ``state`` when the merges before ``time`` were in place."""
        while self.closed.get((state, token), time) >= time:
            state_made, token_made = self.parts.get(state, (-1,))[0], self.parts.get(token, (-1,))[0]
            if state_made > token_made:
                time, _, state = self.parts[state]
            elif token_made >= 0:
                time, token = token_made + 1, self.parts[token][1]
            else:
                return True
        return False

    def encode_word(self, word: bytes) -> list[int]:
        """The arcs of the only path that spells ``word``.

        If the longest tokens from left to right make a path, it is that one.
        Otherwise, since every prefix has one path of its own too, a scan over
        all tokens found in the word settles the last arc of each prefix.
        """
        letters = word.decode("latin-1")
        longest = [token for _, (token, _) in self.scan_longest(letters)]
        if all(self.arcs[a << 32 | b] for a, b in zip(longest, longest[1:])):
            return longest
        last = [-1] * (len(word) + 1)
        for end, (token, size) in self.scan(letters):
            start = end + 1 - size
            if last[end + 1] < 0 and (start == 0 or self.arcs[last[start] << 32 | token]):
                last[end + 1] = token
        path, at = [], len(word)
        while at:
            path.append(last[at])
            at -= len(self.labels[last[at]])
        return path[::-1]

    def encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.split.findall(piece)))

    def encode(self, text: str) -> bytes:
        """Token ids as 32-bit integers; strings of special tokens become their ids."""
        out, start = [], 0
        for found in self.apart.finditer(text) if self.special else ():
            out += [self.encode_plain(text[start : found.start()]), np.int32(self.special[found[0]]).tobytes()]
            start = found.end()
        return b"".join([*out, self.encode_plain(text[start:] if start else text)])

    def encode_plain(self, text: str) -> bytes:
        # Words part before a space, unless white space stands on both sides of it.
        plain = text.isascii() and not any(s in text for s in ("  ", "\n ", "\t ", "\r ", "\v ", "\f ", "\0"))
        if plain or not self.crowded.search(text):
            return b"".join(map(self.pieces.__getitem__, text.replace(" ", "\0 ").split("\0")))
        return self.encode_piece(text)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids`` (array<int>) with the tokens of ``text``.

    ``vocabulary`` is the content of a tokenizer file. A NULL text has no tokens.
    Rows are encoded one by one, so order, repeats and other columns stay; a
    column that is already named ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    docs = docs.drop(ids)
    at = docs.columns.index(text)
    schema = docs.withColumn(ids, F.array().cast("array<int>")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = MergeAutomaton(shared.value)
        for batch in batches:
            coded = [automaton.encode(t) if t else b"" for t in batch.column(at).to_pylist()]
            ends = np.cumsum([0, *map(len, coded)]) // 4
            flat = pa.array(np.frombuffer(b"".join(coded), np.int32))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, ids])

    return docs.mapInArrow(run, schema)


def decode_texts(coded: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Replace column ``ids`` by the text that its tokens spell; NULL and no tokens give an empty text."""
    shared = coded.sparkSession.sparkContext.broadcast(vocabulary)
    coded = coded.drop(text)
    at = coded.columns.index(ids)
    schema = coded.withColumn(text, F.lit("")).drop(ids).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = arc_labels(json.loads(shared.value))
        for batch in batches:
            lists = batch.column(at)
            ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
            texts = [emit_labels(labels, flat[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])]
            kept = [c for i, c in enumerate(batch.columns) if i != at]
            names = [n for i, n in enumerate(batch.schema.names) if i != at]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], names=[*names, text])

    return coded.mapInArrow(run, schema)


def read_vocabulary(name: str) -> str:
    """A tokenizer file's content, from the folder in environment variable ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    coded = encode_texts(read_table(spark, sf_dir, "documents").select("doc_id", "text"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "ids",
    )
    decoded = decode_texts(coded, vocabulary)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
