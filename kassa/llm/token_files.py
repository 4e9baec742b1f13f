"""Token ids in shard files with an index for keyed access.

A shard is one row of a Parquet dataset: the ids of successive documents as raw
32-bit integers, their keys and positions, and a minimal perfect hash of the
keys. The hash gives each key a slot of its own; the slot holds the document's
place and a fingerprint that tells strangers apart, so one document is found in
constant time without a search through the keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kassa.llm.arrays import mixed
from kassa.llm.bpe import Table, read_vocabulary
from kassa.sources.tables import read_table
from kassa.sources.workspace import job_folder

SHARD_TOKENS = 4_000_000
#: Pieces of text that are encoded at once, and those that a worker remembers before it starts anew.
TOGETHER, MOST_PIECES = 2_048, 300_000
SHARD_SCHEMA = (
    "first_key bigint, last_key bigint, part int, n_tokens bigint, keys array<bigint>, "
    "ends binary, payload binary, sizes binary, bits binary, places binary, fingerprints binary"
)


def _seeded(keys: np.ndarray, seed: int) -> np.ndarray:
    return mixed(keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % (1 << 64)))


class KeyIndex:
    """Minimal perfect hash: each level keeps the keys that are alone in their cell and passes on the rest."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray) -> None:
        self.sizes, self.bits = sizes, bits
        self.ranks = np.cumsum(bits) - 1

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        """``keys`` must differ from one another."""
        sizes, levels = [], []
        while len(keys):
            size = 2 * len(keys)
            cells = (_seeded(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(cells, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[cells]]
        return cls(np.array(sizes, np.int64), np.concatenate([np.zeros(0, bool), *levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; -1 for some strangers, while others get the slot of a stored key."""
        out, base = np.full(len(keys), -1), 0
        for level, size in enumerate(self.sizes):
            open_ = np.flatnonzero(out < 0)
            cells = base + (_seeded(keys[open_], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[cells]
            out[open_[hit]] = self.ranks[cells[hit]]
            base += size
        return out


def _shard(part: int, keys: list, counts: list[int], payload: bytearray) -> pa.RecordBatch:
    """One shard as a row. Its ids are by far the largest part, so the row refers to ``payload`` and holds no copy."""
    known, places = np.unique(np.array([k for k in keys if k is not None], np.int64), return_index=True)
    places = places + sum(k is None for k in keys)
    index = KeyIndex.build(known)
    slots = index.slots(known)
    by_slot, marks = np.zeros(len(known), np.uint32), np.zeros(len(known), np.uint32)
    by_slot[slots], marks[slots] = places, _seeded(known, -2) >> np.uint64(32)
    first, last = (int(known[0]), int(known[-1])) if len(known) else (None, None)
    bounds = pa.py_buffer(np.array([0, len(payload)], np.int32))
    columns = {
        "first_key": pa.array([first], pa.int64()), "last_key": pa.array([last], pa.int64()), "part": pa.array([part], pa.int32()),
        "n_tokens": pa.array([len(payload) // 4], pa.int64()), "keys": pa.array([keys], pa.list_(pa.int64())),
        "ends": pa.array([np.cumsum(counts, dtype=np.int64).tobytes()]),
        "payload": pa.BinaryArray.from_buffers(pa.binary(), 1, [None, bounds, pa.py_buffer(payload)]),
        "sizes": pa.array([index.sizes.tobytes()]), "bits": pa.array([np.packbits(index.bits).tobytes()]),
        "places": pa.array([by_slot.tobytes()]), "fingerprints": pa.array([marks.tobytes()]),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def write_token_shards(docs: DataFrame, vocabulary: str, path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode ``text``, end each document with ``end_id`` and write shards by ascending ``key`` to a new folder.

    A NULL text is empty. Rows with a NULL key come first and are kept, but only
    a scan finds them. Repeated keys are all stored; keyed access finds the
    first. Other columns are not stored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.uint32(end_id).tobytes()
    sorted_docs = docs.select(F.col(key).cast("bigint").alias("k"), F.col(text).alias("t")).repartitionByRange("k")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation(), tokenizer.no_padding()
        # Tokens never span a space or a line end, so each piece between them is encoded once.
        table = Table(None)
        part, keys, counts, payload = 0, [], [], bytearray()
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                texts = [(t or "").replace("\n", " ").split(" ") for t in rows.column(1).to_pylist()]
                if len(table) > MOST_PIECES:
                    table.clear()
                new = list({p for pieces in texts for p in pieces}.difference(table))
                # The tokenizer's results are many times as large as the ids, so they are taken in small groups.
                for at in range(0, len(new), TOGETHER):
                    group = new[at : at + TOGETHER]
                    for piece, found in zip(group, tokenizer.encode_batch_fast(group, add_special_tokens=False)):
                        table[piece] = np.array(found.ids, np.uint32).tobytes()
                for k, pieces in zip(rows.column(0).to_pylist(), texts):
                    keys.append(k)
                    ids = b"".join(map(table.__getitem__, pieces)) + end
                    counts.append(len(ids) // 4)
                    payload += ids
                    if len(payload) >= 4 * SHARD_TOKENS:
                        yield _shard(part, keys, counts, payload)
                        part, keys, counts, payload = part + 1, [], [], bytearray()
        if keys:
            yield _shard(part, keys, counts, payload)

    sorted_docs.sortWithinPartitions("k", F.xxhash64("t")).mapInArrow(run, SHARD_SCHEMA).write.parquet(path)


def _found(shard: dict, keys: np.ndarray) -> np.ndarray:
    """Each key's place in the shard, or -1."""
    sizes = np.frombuffer(shard["sizes"], np.int64)
    bits = np.unpackbits(np.frombuffer(shard["bits"], np.uint8), count=int(sizes.sum())).astype(bool)
    slots = KeyIndex(sizes, bits).slots(keys)
    places, marks = np.frombuffer(shard["places"], np.uint32), np.frombuffer(shard["fingerprints"], np.uint32)
    if not len(places):
        return np.full(len(keys), -1)
    same = (slots >= 0) & (marks[slots] == (_seeded(keys, -2) >> np.uint64(32)).astype(np.uint32))
    return np.where(same, places[slots].astype(np.int64), -1)


def _documents(shard: dict, keys: list) -> tuple[list, list, list]:
    """Keys found in the shard, with the ids before each one and its own ids."""
    ends = np.concatenate([[0], np.frombuffer(shard["ends"], np.int64)])
    stored, payload = shard["keys"], shard["payload"]
    nulls = sum(k is None for k in stored) if keys is stored else 0
    known = np.array([k for k in keys if k is not None], np.int64)
    out = ([None] * nulls, list(range(nulls)))
    for k, place in zip(known.tolist(), _found(shard, known).tolist()):
        if place >= 0:
            # A repeated key's rows lie side by side: the first row asked for gets the first of them.
            if keys is stored and out[0] and out[0][-1] == k:
                place = out[1][-1] + 1
            out[0].append(k)
            out[1].append(place)
    return out[0], [int(ends[p]) for p in out[1]], [payload[4 * ends[p] : 4 * ends[p + 1]] for p in out[1]]


def _read(shards: DataFrame, asked: str) -> DataFrame:
    """Documents of ``shards`` whose keys stand in array column ``asked``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                shard = batch.slice(i, 1).to_pylist()[0]
                keys, starts, ids = _documents(shard, shard["keys"] if asked == "keys" else shard[asked])
                base = shard["before"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array([base + s for s in starts], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "ids"],
                )

    return shards.mapInArrow(run, "doc_id bigint, start bigint, ids binary")


def _shards(spark: SparkSession, path: str) -> DataFrame:
    """Shards with ``before``, the ids in all earlier shards. Only one short row per shard meets in the running sum."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    order = Window.orderBy(F.col("first_key").asc_nulls_first(), "part").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("first_key", "part", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))
    same = shards["first_key"].eqNullSafe(before["first_key"]) & (shards["part"] == before["part"])
    return shards.join(before, same).select(shards["*"], "before")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """All stored documents: ``doc_id, start`` (ids before it in the whole dataset) and ``ids`` (little-endian, 32 bits)."""
    return _read(_shards(spark, path), "keys")


def look_up_tokens(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """Documents for the distinct keys in the first column of ``keys``; unknown keys give no row.

    The shards' first keys, a number each, say where a key can lie. Only those
    shards are probed.
    """
    firsts = [r[0] for r in spark.read.schema(SHARD_SCHEMA).parquet(path).where("first_key is not null").select("first_key").distinct().orderBy("first_key").collect()]
    if not firsts:
        return spark.createDataFrame([], "doc_id bigint, start bigint, ids binary")
    bounds = np.array(firsts, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            at = np.searchsorted(bounds, asked, side="right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(asked[at >= 0]), pa.array(bounds[at[at >= 0]])], names=["k", "first_key"])

    asked = keys.select(F.col(f"`{keys.columns[0]}`").cast("bigint").alias("k")).where("k is not null").distinct()
    asked = asked.mapInArrow(run, "k bigint, first_key bigint").groupBy("first_key").agg(F.collect_list("k").alias("asked"))
    return _read(_shards(spark, path).join(asked, "first_key"), "asked")


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards, read them back, and give each one's place, length and checksum."""
    path = job_folder(spark, "token_shards")
    docs = read_table(spark, sf_dir, "documents")
    write_token_shards(docs, read_vocabulary("word_bpe_49k.json"), path, end_id=1)
    return read_token_shards(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
