"""Removal of long passages that occur more than once, by suffix arrays.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts at
another place, in the same or any other document.  The places where such a
string can start are split into runs by the least hash of the ``GRAM``-byte
pieces inside it: equal strings have the same least hash, wherever they stand.
Runs whose hash occurs once hold no
repeats.  The text of the others is dealt
to shards by that hash; each shard sorts its suffixes by induced sorting and
reads from the common prefixes of neighbours which strings repeat.  Equal runs
are merged before that, so a passage with millions of copies is sorted once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm import bytehash
from feedmill.llm.common import read_table, run_dir, saved, text_of
from feedmill.llm.suffix_arrays import permuted_common_prefixes, suffix_array

LENGTH = 400
GRAM = 200

# Text that one suffix array covers, in bytes.
BLOCK_BYTES = 512 << 10
# Different runs with the same hash up to which a shard sorts them together;
# beyond it, their strings are compared by digests in an ordinary aggregation.
SORTED_TOGETHER = 6000


def hash_runs(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Least hash, first and last start of each run of ``length``-byte strings, and
    whether strings may repeat within the run, because its least hash does."""
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    hashes, width, span = bytehash.rolling_hashes(data, gram), length - gram + 1, 1
    least = hashes
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    firsts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    lasts = np.append(firsts[1:], len(least)) - 1
    if (long := lasts - firsts >= width).any():  # text that repeats itself: cut the run
        firsts = np.sort(np.concatenate([firsts[~long], *(np.arange(a, b + 1, width) for a, b in zip(firsts[long], lasts[long]))]))
        lasts = np.append(firsts[1:], len(least)) - 1
    # A string that starts twice in a run puts the least hash at the head of one
    # string of the run and, further on, at the end of another.
    heads, tails = np.flatnonzero(hashes[: len(least)] == least), np.flatnonzero(hashes[width - 1 :] == least)
    head, tail = np.full(len(firsts), len(data)), np.full(len(firsts), -1)
    np.minimum.at(head, np.searchsorted(firsts, heads, "right") - 1, heads)
    np.maximum.at(tail, np.searchsorted(firsts, tails, "right") - 1, tails + width - 1)
    return least[firsts], firsts, lasts, head < tail


def repeated_starts(runs: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """Starts in each run of the strings that occur again in any of the runs."""
    text = np.frombuffer(b"\0".join(runs) + b"\0", np.uint8)
    ends = np.cumsum([len(r) + 1 for r in runs])
    room = np.repeat(ends, np.diff(ends, prepend=0)) - 1 - np.arange(len(text))
    order = suffix_array(text, 256)
    shared = permuted_common_prefixes(text, order, room) >= length
    repeated = shared.copy()
    repeated[order[:-1][shared[order[1:]]]] = True
    starts = np.flatnonzero(repeated)
    return [s - e + len(r) + 1 for s, e, r in zip(np.split(starts, np.searchsorted(starts, ends[:-1])), ends, runs)]


def spans_of(starts: np.ndarray, length: int = LENGTH) -> list[tuple[int, int]]:
    """Maximal stretches of bytes covered by strings at the sorted ``starts``."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, gaps + 1)].tolist(), (starts[np.append(gaps, len(starts) - 1)] + length).tolist()))


def _find_runs(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            for part in pa.Table.from_batches([batch]).to_batches(max_chunksize=1000):
                found = [hash_runs(data) for data in bytehash.text_views(part.column("_text"))]
                owner = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                if len(owner):
                    hashes, firsts, lasts, loops = (np.concatenate(c) for c in zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("_doc").take(owner), pa.array(hashes.view(np.int64)), pa.array(firsts.astype(np.int32)), pa.array(lasts.astype(np.int32)), pa.array(loops)],
                        names=["_doc", "hash", "first", "last", "loops"],
                    )

    return docs.mapInArrow(run, f"_doc {_kind(docs)}, hash bigint, first int, last int, loops boolean")


def _kind(docs: DataFrame) -> str:
    return docs.schema["_doc"].dataType.simpleString()


def _cut_runs(docs: DataFrame) -> DataFrame:
    """Digest of each run of ``docs.runs``, and its text where the task meets it first."""

    def run(batches):
        names, seen = ["_doc", "hash", "first", "loops", "digest", "bytes", "body"], set()
        for batch in batches:
            for part in pa.Table.from_batches([batch]).to_batches(max_chunksize=200):
                rows = []
                for i, (data, runs) in enumerate(zip(bytehash.text_views(part.column("_text")), part.column("runs").to_pylist())):
                    for r in runs:
                        body = data[r["first"] : r["last"] + LENGTH].tobytes()
                        digest = hashlib.blake2b(body, digest_size=16).digest()
                        rows.append((i, r["hash"], r["first"], r["any_loops"], digest, len(body), None if digest in seen else body))
                        seen.add(digest)
                if rows:
                    owner, *columns = zip(*rows)
                    kinds = [pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.int32(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([part.column("_doc").take(pa.array(owner)), *[pa.array(c, k) for c, k in zip(columns, kinds)]], names=names)

    return docs.mapInArrow(run, f"_doc {_kind(docs)}, hash bigint, first int, loops boolean, digest binary, bytes int, body binary")


def _sort_shards(bodies: DataFrame) -> DataFrame:
    """Repeated stretches of each run, from the suffix array of its shard."""

    def found(held: dict[bytes, bytes]) -> pa.RecordBatch:
        spans = [spans_of(s) for s in repeated_starts(list(held.values()))]
        kept = [(d, a, b) for d, s in zip(held, spans) for a, b in s]
        digests, starts, ends = zip(*kept) if kept else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], names=["digest", "start", "end"])

    def run(batches):
        held, size, last = {}, 0, None
        for batch in batches:
            for key, digest, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if key != last and size > BLOCK_BYTES:
                    yield found(held)
                    held, size = {}, 0
                last = key
                if digest not in held:
                    held[digest] = body.as_py()
                    size += len(held[digest])
        if held:
            yield found(held)

    # Sorting takes long for its bytes, so small partitions are not merged.
    shards = int(bodies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return bodies.repartition(shards, "hash").sortWithinPartitions("hash").select("hash", "digest", "body").mapInArrow(run, "digest binary, start int, end int")


def _compare_digests(bodies: DataFrame) -> DataFrame:
    """The same for hashes with very many different runs: one digest for each string."""

    def run(batches):
        for batch in batches:
            for digest, body in zip(batch.column("digest").to_pylist(), batch.column("body").to_pylist()):
                starts = range(len(body) - LENGTH + 1)
                strings = [hashlib.blake2b(body[i : i + LENGTH], digest_size=16).digest() for i in starts]
                yield pa.RecordBatch.from_arrays([pa.array([digest] * len(strings), pa.binary()), pa.array(starts, pa.int32()), pa.array(strings, pa.binary())], names=["digest", "start", "string"])

    strings = bodies.select("digest", "body").mapInArrow(run, "digest binary, start int, string binary")
    place = F.struct("digest", "start")
    twice = strings.groupBy("string").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b").select("string")
    return strings.join(twice, "string").select("digest", "start", (F.col("start") + LENGTH).alias("end")).distinct()


def repeated_spans(docs: DataFrame, folder: str) -> DataFrame:
    """Stretches to remove: _doc and spans (start, end); only documents that have some."""
    runs = saved(_find_runs(docs), f"{folder}/runs")
    again = runs.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.max("loops").alias("any_loops")).where("n > 1 or any_loops").select("hash", "any_loops")
    wanted = runs.join(again, "hash").groupBy("_doc").agg(F.collect_set(F.struct("hash", "first", "last", "any_loops")).alias("runs"))
    cut = saved(_cut_runs(docs.join(wanted, "_doc")), f"{folder}/cut")
    place = F.struct("_doc", "first")
    groups = cut.groupBy("hash", "digest", "bytes").agg((F.min(place) != F.max(place)).alias("copied"), F.max("loops").alias("loops"))
    mixed = groups.groupBy("hash").agg(F.count(F.lit(1)).alias("different"), F.max("loops").alias("loops")).where("different > 1 or loops").drop("loops")
    bodies = saved(cut.where("body is not null").select("hash", "digest", "body").join(mixed, "hash"), f"{folder}/bodies")
    parts = _sort_shards(bodies.where(F.col("different") <= SORTED_TOGETHER))
    many = bodies.where(F.col("different") > SORTED_TOGETHER)
    if not many.isEmpty():
        parts = parts.unionByName(_compare_digests(many.dropDuplicates(["digest"])))
    whole = groups.where("copied").select("digest", F.lit(0).alias("start"), F.col("bytes").alias("end"))
    found = saved(parts.unionByName(whole), f"{folder}/found")
    at = F.struct((F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end"))
    return cut.select("_doc", "first", "digest").join(found, "digest").groupBy("_doc").agg(F.collect_set(at).alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without its repeated passages.

    Returns the id column, n_bytes, n_removed, n_spans (maximal removed
    stretches) and kept (the remaining bytes).  NULL counts as empty; texts
    shorter than ``LENGTH`` bytes stay whole.  Rows that repeat both id and text
    are one document: they are no repeats of each other, and each gets a row.
    """
    text = text_of(text_col)
    texts = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("content")).alias("_doc"), text.alias("_text"))
    spans = repeated_spans(texts, run_dir(docs.sparkSession, "suffix-repeats"))
    rows = texts.join(spans, "_doc", "left").select("_doc.id", "_text", "spans.start", "spans.end")

    def run(batches):
        for batch in batches:
            for part in pa.Table.from_batches([batch]).to_batches(max_chunksize=500):
                out = []
                for data, starts, ends in zip(bytehash.text_views(part.column("_text")), part.column("start").to_pylist(), part.column("end").to_pylist()):
                    edges = np.zeros(len(data) + 1, np.int32)
                    np.add.at(edges, np.array(starts or [], int), 1)
                    np.add.at(edges, np.array(ends or [], int), -1)
                    gone = np.cumsum(edges) > 0
                    out.append((len(data), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), data[~gone[:-1]].tobytes()))
                if out:
                    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))], names=[id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages that occur elsewhere are removed."""
    out = remove_repeats(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
