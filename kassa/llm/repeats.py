"""Removal of long passages that occur earlier, by suffix arrays over byte strings.

A string of 100 bytes is looked for everywhere, in all documents. To bring equal
strings together without sorting the whole corpus in one place, each string is
known by an anchor: the 24 bytes in it with the smallest hash. Only where an
anchor occurs more than once can a string repeat. Those places, with the bytes
around them, meet by anchor and are sorted there in two stages: suffixes that
are smaller than their successor directly, the others from their successors'
order, bucket by bucket. Neighbours with 100 bytes in common are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.arrays import Hasher, mixed, text_slices
from kassa.sources.tables import read_table
from kassa.sources.workspace import job_folder

LENGTH, ANCHOR = 100, 24
#: Places of one anchor that are sorted together. More of them are dealt to several tasks, whose finds are merged.
TOGETHER = 4_000
CHUNK_BYTES = 2 << 20


def anchored_runs(hasher: Hasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``anchor, row, start, end, places``: runs of strings (by first byte) with the same anchor, and its places in them."""
    found = []
    for base in range(0, max(len(data) - LENGTH + 1, 0), 1 << 20):
        part = data[base : base + (1 << 20) + LENGTH - 1]
        places = np.arange(len(part) - ANCHOR + 1)
        hashes = hasher.ranges(hasher.sums(part), places, places + ANCHOR)
        least = hashes >> np.uint64(24) << np.uint64(24) | places.astype(np.uint64)
        width = LENGTH - ANCHOR + 1
        span = 1
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        at = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
        starts = base + np.arange(len(at))
        rows = np.searchsorted(offsets, starts, side="right") - 1
        inside = starts + LENGTH <= offsets[rows + 1]
        at, starts, rows = at[inside], starts[inside], rows[inside]
        if len(at):
            cut = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (rows[1:] != rows[:-1])]))
            anchors, held, begins = hashes[at[cut]].view(np.int64), rows[cut], starts[cut]
            ends = np.append(starts[cut[1:] - 1], starts[-1]) + 1
            # In a text that repeats a character, one anchor goes on from place to place.
            new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (held[1:] != held[:-1])]))
            last = np.append(new[1:], len(cut)) - 1
            found.append((anchors[new], held[new], begins[new], ends[last], last - new + 1))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    return tuple(np.concatenate(x) for x in zip(*found))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes of ``text`` (bytes, the last one 0) in the order of their first 100 bytes."""
    n = len(text)
    places = np.arange(n)
    # How far each byte's run of equal bytes goes, and what comes after it.
    ends = np.where(np.append(text[1:] != text[:-1], True), places, n)
    after = np.minimum.accumulate(ends[::-1])[::-1] + 1
    follows = np.append(text, 0)[np.minimum(after, n)].astype(np.int16)
    follows[after >= n] = -1
    rising = follows > text
    padded = np.concatenate([text, np.zeros(LENGTH, np.uint8)])
    direct = places[rising]
    keys = np.lib.stride_tricks.sliding_window_view(padded, LENGTH)[direct]
    # Numpy drops zeros at the end of byte strings; they are smaller than all else, so the order stays.
    direct = direct[np.argsort(np.ascontiguousarray(keys).view(f"S{LENGTH}").ravel(), kind="stable")]
    order, ranks = np.empty(n, np.int64), np.full(n + 1, -1)
    falling = places[~rising]
    falling = falling[np.argsort(text[falling], kind="stable")]
    direct = direct[np.argsort(text[direct], kind="stable")]
    cuts_f, cuts_d = np.searchsorted(text[falling], np.arange(257)), np.searchsorted(text[direct], np.arange(257))
    done = 0
    for byte in np.unique(text):
        induced = falling[cuts_f[byte] : cuts_f[byte + 1]]
        run = after[induced] - induced
        induced = induced[np.lexsort((ranks[after[induced]], run))]
        for part in (induced, direct[cuts_d[byte] : cuts_d[byte + 1]]):
            order[done : done + len(part)] = part
            ranks[part] = np.arange(done, done + len(part))
            done += len(part)
    return order


def first_places(contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each 100-byte string in ``contexts``: context, offset in it, and whether it stood before in the list."""
    sizes = np.array([len(c) for c in contexts])
    text = np.frombuffer(b"\xff".join(contexts) + b"\xff", np.uint8) + np.uint8(1)
    ends = np.cumsum(sizes + 1) - 1
    order = suffix_array(text)
    owner = np.searchsorted(ends, order, side="left")
    order = order[order + LENGTH <= ends[owner]]
    views = np.lib.stride_tricks.sliding_window_view(text, LENGTH)
    new = np.ones(len(order), bool)
    for at in range(1, len(order), 1 << 16):
        here = order[at - 1 : at + (1 << 16)]
        held = views[here]
        new[at : at + len(here) - 1] = (held[1:] != held[:-1]).any(axis=1)
    groups = np.flatnonzero(new)
    least = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.append(groups, len(order))))
    again = np.zeros(len(text), bool)
    again[order[order > least]] = True
    strings = np.sort(order)
    owner = np.searchsorted(ends, strings, side="left")
    return owner, strings - (ends - sizes)[owner], again[strings]


def _anchors(texts: DataFrame) -> DataFrame:
    """Each text's anchors, once, with the number of their places in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            versions = batch.column(0).to_numpy()
            for row, data, offsets in text_slices(batch.column(1)):
                anchors, rows, _, _, places = anchored_runs(hasher, data, offsets)
                order = np.argsort(anchors.view(np.uint64) ^ mixed(rows.astype(np.uint64) + np.uint64(1)))
                anchors, rows = anchors[order], rows[order]
                cut = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])])[: len(rows)])
                places = np.add.reduceat(places[order], cut) if len(cut) else places
                columns = [pa.array(anchors[cut]), pa.array(versions[row + rows[cut]]), pa.array(places)]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "version", "places"])

    return texts.mapInArrow(run, "anchor bigint, version bigint, places bigint")


def _packed(rows: DataFrame) -> DataFrame:
    """Texts compressed for their way through shuffles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            texts = pa.array([pack((t or "").encode()) for t in batch.column(2).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["id", "version", "packed"])

    return rows.mapInArrow(run, "id bigint, version bigint, packed binary")


def _contexts(rows: DataFrame) -> DataFrame:
    """``id, version, packed, anchors(anchor, n)`` to one row per place of those anchors, with all strings it stands for.

    Places of an anchor that follow each other share a row, whose ``n`` is then negative: it may repeat within itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, unpack = Hasher(), zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for i in range(len(batch)):
                data = np.frombuffer(unpack(batch.column(2)[i].as_py()), np.uint8)
                wanted = batch.column(3)[i].values
                known, n = wanted.field("anchor").to_numpy(), wanted.field("n").to_numpy()
                order = np.argsort(known)
                known, n = known[order], n[order]
                anchors, _, starts, ends, places = anchored_runs(hasher, data, np.array([0, len(data)]))
                at = np.minimum(np.searchsorted(known, anchors), len(known) - 1)
                hit = np.flatnonzero(known[at] == anchors)
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[hit]), pa.array(np.where(places[hit] > 1, -1, 1) * n[at[hit]]), pa.array(np.full(len(hit), batch.column(0)[i].as_py())),
                     pa.array(np.full(len(hit), batch.column(1)[i].as_py())), pa.array(starts[hit]),
                     pa.array([raw[a : b + LENGTH - 1] for a, b in zip(starts[hit], ends[hit])], pa.binary())],
                    names=["anchor", "n", "id", "version", "start", "bytes"],
                )

    return rows.mapInArrow(run, "anchor bigint, n bigint, id bigint, version bigint, start bigint, bytes binary")


def _repeats(contexts: DataFrame) -> DataFrame:
    """Repeated strings as ``version, start, end`` (first bytes, end excluded).

    Of anchors whose places were dealt to several tasks, rows with a
    ``fingerprint`` name strings that are new to their task.
    """

    def finds(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.sort_by([("id", "ascending"), ("version", "ascending"), ("start", "ascending")])
        anchors, n, ids, versions, starts = (rows.column(i).to_numpy() for i in range(5))
        several, n = n < 0, np.abs(n)
        texts = rows.column(5).to_pylist()
        first, distinct = {}, {}
        copies = np.zeros(len(texts), bool)
        for i, text in enumerate(texts):
            copies[i] = first.setdefault(text, i) != i
            if not copies[i]:
                distinct.setdefault(anchors[i], []).append(i)
        sizes = np.array([len(t) for t in texts]) - LENGTH + 1
        out = [(versions[copies], starts[copies], (starts + sizes)[copies])]
        # An anchor with one context only has nothing left to compare, unless it repeats within or elsewhere.
        open_ = [i for held in distinct.values() if len(held) > 1 or several[held[0]] or n[held[0]] > TOGETHER for i in held]
        open_ = np.array(sorted(open_), np.int64)
        fingerprints = None
        if len(open_):
            owner, offset, again = first_places([texts[i] for i in open_])
            at = open_[owner]
            seen_at, seen = at[again], (starts[at] + offset)[again]
            if len(seen):
                cut = np.flatnonzero(np.concatenate([[True], (seen_at[1:] != seen_at[:-1]) | (seen[1:] != seen[:-1] + 1)]))
                out.append((versions[seen_at[cut]], seen[cut], np.append(seen[cut[1:] - 1], seen[-1]) + 1))
            new = ~again & (n[at] > TOGETHER)
            fingerprints = [
                (int.from_bytes(hashlib.blake2b(texts[i][o : o + LENGTH], digest_size=8).digest(), "little", signed=True), ids[i], versions[i], starts[i] + o)
                for i, o in zip(at[new].tolist(), offset[new].tolist())
            ]
        version, start, end = (np.concatenate(x) for x in zip(*out))
        nothing = pa.nulls(len(version), pa.int64())
        yield pa.RecordBatch.from_arrays([nothing, nothing, pa.array(version), pa.array(start), pa.array(end)], names=names)
        if fingerprints:
            mark, id_, version, start = (np.array(x, np.int64) for x in zip(*fingerprints))
            yield pa.RecordBatch.from_arrays([pa.array(mark), pa.array(id_), pa.array(version), pa.array(start), pa.array(start + 1)], names=names)

    names = ["fingerprint", "id", "version", "start", "end"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > CHUNK_BYTES:
                rows = pa.Table.from_batches(held).combine_chunks()
                anchors = rows.column(0).to_numpy()
                # The last anchor may go on in the next batch.
                whole = int(np.flatnonzero(anchors == anchors[-1])[0])
                if whole:
                    yield from finds(rows.slice(0, whole))
                    held = rows.slice(whole).combine_chunks().to_batches()
                    size = sum(b.nbytes for b in held)
        if held and sum(map(len, held)):
            yield from finds(pa.Table.from_batches(held))

    share = F.pmod("version", F.ceil(F.abs("n") / TOGETHER))
    dealt = contexts.withColumn("share", share).repartition("anchor", "share").sortWithinPartitions("anchor", "share").drop("share")
    return dealt.mapInArrow(run, "fingerprint bigint, id bigint, version bigint, start bigint, end bigint")


def repeated_spans(docs: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The packed rows of ``docs``, and per distinct text its first owner and ``spans`` of repeated strings."""
    spark, folder = docs.sparkSession, job_folder(docs.sparkSession, "repeats")
    body = F.coalesce(F.col(text), F.lit(""))
    # A NULL id comes before all others.
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(body).alias("version"), body.alias("text"))
    # Equal texts are one from here on: later owners lose everything.
    owners = rows.where(F.octet_length("text") >= LENGTH).groupBy("version").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("owners"))
    anchors = _anchors(rows.select("version", "text"))
    shared = anchors.groupBy("anchor").agg(F.sum("places").alias("n")).where("n > 1")
    wanted = anchors.select("anchor", "version").join(shared, "anchor").groupBy("version").agg(F.collect_set(F.struct("anchor", "n")).alias("anchors"))
    packed = _packed(rows)
    first = packed.join(owners.join(wanted, "version"), "version").where("id = first_id").dropDuplicates(["version"])
    _repeats(_contexts(first.select("id", "version", "packed", "anchors"))).write.parquet(f"{folder}/finds")
    finds = spark.read.parquet(f"{folder}/finds")
    marked = finds.where("fingerprint is not null")
    earliest = marked.groupBy("fingerprint").agg(F.min(F.struct("id", "version", "start")).alias("first"))
    later = marked.join(earliest, "fingerprint").where(F.struct("id", "version", "start") != F.col("first"))
    spans = finds.where("fingerprint is null").select("version", "start", "end").union(later.select("version", "start", "end"))
    spans = spans.groupBy("version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return packed, owners.join(spans, "version", "left")


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Take out every byte that lies in a 100-byte string which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or in the same one
    before. Strings are judged on the texts as they come, overlaps count, and no
    string goes over the end of a document. Returns ``doc_id, n_bytes, n_removed,
    n_spans, kept`` (binary, since a cut may part a character). A NULL text is
    empty, a NULL ``doc_id`` comes first, rows with equal ``doc_id`` and text are
    one document and share its result, and those with other texts are ordered by
    a hash. Other columns are left out.
    """
    packed, found = repeated_spans(docs, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                data = np.frombuffer(unpack(row["packed"]), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if row["first_id"] is not None and row["id"] != row["first_id"]:
                    change[[0, -1]] = 1, -1
                elif row["spans"]:
                    spans = np.array([(s["start"], s["end"] + LENGTH - 1) for s in row["spans"]])
                    np.add.at(change, spans[:, 0], 1)
                    np.add.at(change, spans[:, 1], -1)
                gone = np.cumsum(change)[:-1] > 0
                begins = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                id_ = None if row["id"] == -(1 << 63) else row["id"]
                out.append((id_, len(data), int(gone.sum()), begins, data[~gone].tobytes()))
            columns = list(zip(*out)) or [()] * 5
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = packed.join(found, "version", "left").select("id", "first_id", "spans", "packed")
    return joined.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document once repeated passages are gone, as a digest."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
