"""Removal of long phrases that also stand in earlier documents, by string-search automata.

A phrase of 50 words is known by an anchor: the 12 words in it with the smallest
hash. Where an anchor stands in several texts, the words around it are brought
together, and the phrases that recur there are confirmed. They are compiled into
Aho-Corasick automata, one for each share of anchors, and all texts that hold these
anchors are streamed through their automaton, which finds every occurrence.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.arrays import Hasher, mixed, text_slices
from kassa.sources.tables import read_table
from kassa.sources.workspace import job_folder

LENGTH, ANCHOR = 50, 12
#: Texts with one anchor that share an automaton. More of them are dealt to several, whose finds are merged.
TOGETHER = 4_000
CHUNK_BYTES = 2 << 20
#: Anchors in more than one of so many places are joined by broadcast; there are no more of them than this.
COMMON = 10_000
#: Stands for a NULL id, which comes before all others.
NO_ID = -(1 << 63)


def anchored_phrases(hasher: Hasher, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """``anchor, row, start, end``: successive phrases (by first word) with the same anchor, of rows that begin at ``first``."""
    found, slice_ = [np.zeros((4, 0), np.int64)], 1 << 20
    hasher.grow(slice_ + LENGTH)
    for base in range(0, len(words) - LENGTH + 1, slice_):
        part = words[base : base + slice_ + LENGTH - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * hasher.power[: len(part)], dtype=np.uint64)])
        grams = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * hasher.inverse[: len(part) - ANCHOR + 1])
        # The smallest hash and its place in one number, over ever wider windows.
        least, width = grams >> np.uint64(24) << np.uint64(24) | np.arange(len(grams), dtype=np.uint64), 1
        while width < LENGTH - ANCHOR + 1:
            step = min(width, LENGTH - ANCHOR + 1 - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        place = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
        start = base + np.arange(len(place))
        row = np.searchsorted(first, start, side="right") - 1
        whole = start + LENGTH <= first[row + 1]
        anchor, start, row = grams[place[whole]].view(np.int64), start[whole], row[whole]
        # In a text that repeats a word, one anchor goes on from place to place.
        cut = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])[: len(anchor)])
        ends = np.append(cut[1:], len(anchor))[: len(cut)]
        found.append(np.stack([anchor[cut], row[cut], start[cut], start[cut] + ends - cut]))
    return tuple(np.concatenate(found, axis=1))


def _texts(docs: DataFrame, text: str) -> DataFrame:
    """Every row's words, packed, with a hash of them and the anchors in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, pack = Hasher(), zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                _, _, words, first = hasher.words(data, offsets)
                anchors, rows, _, _ = anchored_phrases(hasher, words, first)
                bounds, raw = np.searchsorted(rows, np.arange(len(offsets))), data.tobytes()
                held = [b" ".join(raw[a:b].split()) for a, b in zip(offsets[:-1], offsets[1:])]
                columns = [
                    batch.column(0).slice(row, len(held)),
                    pa.array([int.from_bytes(hashlib.blake2b(t, digest_size=8).digest(), "little", signed=True) for t in held]),
                    pa.array(np.diff(first)),
                    pa.array([np.unique(anchors[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.list_(pa.int64())),
                    pa.array([pack(t) for t in held], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "version", "n_words", "anchors", "packed"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id"), F.col(text).cast("string").alias("text"))
    rows = rows.mapInArrow(run, "id bigint, version bigint, n_words bigint, anchors array<bigint>, packed binary")
    return rows.withColumn("row", F.monotonically_increasing_id())


def shared_anchors(owners: DataFrame) -> DataFrame:
    """``version, anchors(anchor, n)``: per text the anchors that ``n`` texts have, two at least."""
    links = owners.select("version", F.explode("anchors").alias("anchor"))
    counts = links.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    many = (links.count() // COMMON) or 1
    common = F.broadcast(counts.where(F.col("n") > many))
    rest = links.join(common, "anchor", "left_anti").join(counts.where(F.col("n") <= many), "anchor")
    links = links.join(common, "anchor").unionByName(rest)
    return links.groupBy("version").agg(F.collect_list(F.struct("anchor", "n")).alias("wanted"))


def _passages(texts: DataFrame) -> DataFrame:
    """``id, version, packed, wanted`` to the words around each wanted anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, unpack = Hasher(), zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for i in range(len(batch)):
                raw = unpack(batch.column(2)[i].as_py())
                wanted = batch.column(3)[i].values
                known, n = wanted.field("anchor").to_numpy(), wanted.field("n").to_numpy()
                order = np.argsort(known)
                known, n = known[order], n[order]
                starts, ends, words, first = hasher.words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
                anchors, _, start, end = anchored_phrases(hasher, words, first)
                at = np.minimum(np.searchsorted(known, anchors), len(known) - 1)
                hit = np.flatnonzero(known[at] == anchors)
                around = [raw[a:b] for a, b in zip(starts[start[hit]].tolist(), ends[end[hit] + LENGTH - 2].tolist())]
                owner = [pa.array(np.full(len(hit), batch.column(c)[i].as_py())) for c in (0, 1)]
                columns = [pa.array(anchors[hit]), pa.array(n[at[hit]]), *owner, pa.array(start[hit]), pa.array(around, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "n", "id", "version", "start", "words"])

    return texts.mapInArrow(run, "anchor bigint, n bigint, id bigint, version bigint, start bigint, words binary")


def phrase_groups(texts: list[str], hasher: Hasher) -> tuple[np.ndarray, ...]:
    """Text and place of every phrase in ``texts`` (one character a word), each group's first phrase, and their groups.

    Equal phrases share a group.
    """
    sizes = np.array([len(t) for t in texts])
    codes = mixed(np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
    hasher.grow(len(codes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * hasher.power[: len(codes)], dtype=np.uint64)])
    count = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(texts)), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = (np.cumsum(sizes) - sizes)[owner] + place
    _, first, group = np.unique((sums[at + LENGTH] - sums[at]) * hasher.inverse[at], return_index=True, return_inverse=True)
    return owner, place, first, group


def locate(rows: pa.Table, hasher: Hasher) -> Iterator[tuple[np.ndarray, ...]]:
    """Occurrences of phrases that an earlier document has, among passages that share anchors.

    Yields ``fingerprint, id, version, start, end`` (words). Of anchors that were
    dealt to several automata, rows with a fingerprint name phrases whose first
    occurrence may lie with another one.
    """
    rows = rows.sort_by([("id", "ascending"), ("version", "ascending"), ("start", "ascending")])
    anchors, n, ids, _, starts = (rows.column(i).to_pylist() for i in range(5))
    versions = rows.column(3).to_numpy()
    # One character for each word; texts that are equal are worked on once.
    letters: dict[bytes, str] = {}
    seen: dict[bytes, int] = {}
    texts, owners, text_anchor, which = [], [], [], []
    for i, raw in enumerate(rows.column(5).to_pylist()):
        at = seen.setdefault(raw, len(texts))
        which.append(at)
        if at == len(texts):
            for word in raw.split(b" "):
                if word not in letters:
                    code = len(letters) + 1
                    letters[word] = chr(code + 0x800 if code >= 0xD800 else code)
            texts.append("".join([letters[w] for w in raw.split(b" ")]))
            owners.append(i)
            text_anchor.append(anchors[i])
    recurs = np.zeros(len(texts), bool)
    recurs[[t for t, i in zip(which, range(len(ids))) if ids[i] != ids[owners[t]]]] = True
    by_anchor = defaultdict(list)
    for t, anchor in enumerate(text_anchor):
        by_anchor[anchor].append(t)
    automaton = ahocorasick.Automaton()
    # A passage that is the same wherever its anchor stands is one phrase; others are compared phrase by phrase.
    for held in by_anchor.values():
        if len(held) == 1 and recurs[held[0]]:
            automaton.add_word(texts[held[0]], (ids[owners[held[0]]], len(texts[held[0]])))
    mixed_ = [t for held in by_anchor.values() if len(held) > 1 for t in held]
    dealt = [held[0] for held in by_anchor.values() if len(held) == 1 and n[owners[held[0]]] > TOGETHER]
    compared = sorted(mixed_ + dealt)
    if compared:
        text, place, first, group = phrase_groups([texts[t] for t in compared], hasher)
        text = np.array(compared)[text]
        # Texts are in the order of their first documents, so each group's first phrase is its earliest.
        owner_ids = np.array(ids, np.int64)[np.array(owners)]
        again = np.zeros(len(first), bool)
        again[group[(owner_ids[text] != owner_ids[text[first[group]]]) | recurs[text]]] = True
        for p in first[again].tolist():
            phrase = texts[text[p]][place[p] : place[p] + LENGTH]
            if phrase not in automaton:
                automaton.add_word(phrase, (int(owner_ids[text[p]]), LENGTH))
        marks = [p for p in first.tolist() if n[owners[text[p]]] > TOGETHER]
        if marks:
            spelled = {letter: word for word, letter in letters.items()}
            prints = [
                hashlib.blake2b(b" ".join([spelled[c] for c in texts[text[p]][place[p] : place[p] + LENGTH]]), digest_size=16).digest()
                for p in marks
            ]
            at = np.array([owners[text[p]] for p in marks])
            start = np.array(starts)[at] + place[marks]
            yield prints, np.array(ids)[at], versions[at], start, start + LENGTH
    if not len(automaton):
        return
    automaton.make_automaton()
    hits = []
    for text in texts:
        runs: list[list[int]] = []
        for end, (owner, length) in automaton.iter(text):
            if runs and runs[-1][0] == owner and end - length + 1 <= runs[-1][2]:
                runs[-1][2] = end + 1
            else:
                runs.append([owner, end - length + 1, end + 1])
        hits.append(runs)
    found = [(i, starts[i] + a, starts[i] + b) for i, t in enumerate(which) for owner, a, b in hits[t] if owner < ids[i]]
    if found:
        at, start, end = np.array(found).T
        yield [None] * len(at), np.array(ids)[at], versions[at], start, end


def _found(passages: DataFrame) -> DataFrame:
    """Build an automaton for every share of anchors, and stream their passages through it."""

    def finds(rows: pa.Table, hasher: Hasher) -> Iterator[pa.RecordBatch]:
        for prints, *numbers in locate(rows, hasher):
            columns = [pa.array(prints, pa.binary()), *[pa.array(x, pa.int64()) for x in numbers]]
            yield pa.RecordBatch.from_arrays(columns, names=["fingerprint", "id", "version", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, hasher = [], 0, Hasher()
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > CHUNK_BYTES:
                rows = pa.Table.from_batches(held).combine_chunks()
                anchors = rows.column(0).to_numpy()
                # The last anchor may go on in the next batch.
                whole = int(np.flatnonzero(anchors == anchors[-1])[0])
                if whole:
                    yield from finds(rows.slice(0, whole), hasher)
                    held = rows.slice(whole).combine_chunks().to_batches()
                    size = sum(b.nbytes for b in held)
        if held and sum(map(len, held)):
            yield from finds(pa.Table.from_batches(held), hasher)

    share = F.pmod("version", F.ceil(F.col("n") / TOGETHER))
    dealt = passages.withColumn("share", share).repartition("anchor", "share").sortWithinPartitions("share", "anchor").drop("share")
    return dealt.mapInArrow(run, "fingerprint binary, id bigint, version bigint, start bigint, end bigint")


def remove_phrases(docs: DataFrame, text: str = "text") -> DataFrame:
    """Take out every word that lies in 50 successive words which also stand in an earlier document.

    Earlier means a smaller ``doc_id``; repeats within one document stay. Words are
    parted by ASCII blanks and compared as they are. Phrases are judged on the texts
    as they come. Returns ``doc_id, n_words, n_removed, kept`` (words joined by one
    blank). A NULL text is empty, a NULL ``doc_id`` comes first, rows with equal
    ``doc_id`` are no earlier than each other. Other columns are left out.
    """
    spark, folder = docs.sparkSession, job_folder(docs.sparkSession, "phrases")
    _texts(docs, text).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    # Equal texts are one from here on: later owners lose everything.
    owners = texts.where(F.col("n_words") >= LENGTH).groupBy("version").agg(F.min(F.struct("id", "row", "anchors")).alias("first"))
    owners.select("version", F.col("first.id").alias("first_id"), "first.row", "first.anchors").write.parquet(f"{folder}/owners")
    owners = spark.read.parquet(f"{folder}/owners")
    wanted = owners.select("version", "row").join(shared_anchors(owners), "version").drop("version")
    passages = _passages(texts.join(wanted, "row").select("id", "version", "packed", "wanted"))
    _found(passages).write.parquet(f"{folder}/finds")
    finds = spark.read.parquet(f"{folder}/finds")
    marked = finds.where("fingerprint is not null")
    later = marked.join(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprint").where("id > first_id")
    spans = finds.where("fingerprint is null").select("version", "start", "end").union(later.select("version", "start", "end"))
    spans = spans.groupBy("version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    found = owners.select("version", "first_id").join(spans, "version", "left").withColumnRenamed("version", "first_version")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for id_, first_id, n_words, spans, packed in zip(*[c.to_pylist() for c in batch.columns]):
                kept, gone = unpack(packed), 0
                if first_id is None and n_words >= LENGTH:
                    kept, gone = b"", n_words
                elif spans:
                    change = np.zeros(n_words + 1, np.int64)
                    np.add.at(change, [s["start"] for s in spans], 1)
                    np.add.at(change, [s["end"] for s in spans], -1)
                    stay = np.cumsum(change)[:-1] == 0
                    kept, gone = b" ".join([w for w, s in zip(kept.split(b" "), stay.tolist()) if s]), n_words - int(stay.sum())
                out.append((None if id_ == NO_ID else id_, n_words, gone, kept.decode()))
            columns = [pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 4, [pa.int64()] * 3 + [pa.string()])]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept"])

    # A long text without a match is a copy of an earlier document's.
    first = (F.col("version") == F.col("first_version")) & (F.col("id") == F.col("first_id"))
    joined = texts.join(found, first, "left").select("id", "first_id", "n_words", "spans", "packed")
    return joined.mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without phrases of earlier ones, as a digest."""
    return remove_phrases(read_table(spark, sf_dir, "documents")).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
