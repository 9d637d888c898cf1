"""Similarity join of texts on their sets of word shingles, by chosen paths.

Texts are similar when the sets of their runs of ``WORDS`` words have a Jaccard
similarity of ``SIMILARITY`` or more.  In each of several runs a set chooses a
few of its shingles by a hash that all sets share, and from each of these again
a few, which makes a tree of paths.  Similar sets choose common paths; other
sets, even with a passage in common, soon part.  Sets that share a path form a
bucket.  Small buckets are compared pair by pair on sketches, larger ones are
left to their longer paths, and runs are repeated until pairs at the limit meet
with the probability ``RECALL``.  Texts that meet this way, directly or through
others, are then compared exactly with all of their group.

Equal sets are handled as one with a count, and dense groups as links to one
member, so groups of copies never grow into all their pairs.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm import bytehash
from feedmill.llm.common import read_table, run_dir, saved, text_of
from feedmill.llm.components import components

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99

# Shingles that a set chooses at each step on average, and steps of the longest paths.
CHOSEN = 1.5
STEPS = 3

# Sketch: least values under so many hashes, one byte of each; pairs whose
# sketches agree in a share below MAYBE (some four standard deviations below
# the limit) are not similar.
SKETCH = 64
MAYBE = 0.6
# Buckets compared before their longest paths are reached, and at the end.
SMALL, LARGE = 50, 4000
# Texts of a group that are compared in one block.
BLOCK = 400

_MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, SKETCH, dtype=np.uint64) | np.uint64(1)


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Runs after which a pair at the limit shares a longest path with probability ``recall``."""
    meet = 1.0
    for _ in range(STEPS):
        meet = 1 - math.exp(-CHOSEN * similarity * meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def chosen_paths(shingles: np.ndarray, runs: int) -> np.ndarray:
    """Hashes of all paths of a set; the lowest two bits tell the steps."""
    limit = np.uint64(min(CHOSEN / len(shingles), 1.0) * (2**64 - 2049))
    paths, found = bytehash.mix(np.arange(1, runs + 1, dtype=np.uint64) << np.uint64(32)), []
    for step in range(1, STEPS + 1):
        longer = []
        for at in range(0, len(shingles), 1 << 15):
            draws = bytehash.mix(paths[:, None] ^ shingles[None, at : at + (1 << 15)])
            longer.append(draws[draws <= limit])
        paths = bytehash.mix(np.unique(np.concatenate(longer)) + np.uint64(step))
        found.append((paths & ~np.uint64(3)) | np.uint64(step))
    return np.concatenate(found)


def sketch(shingles: np.ndarray) -> bytes:
    least = np.full(SKETCH, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 1 << 14):
        least = np.minimum(least, (shingles[None, at : at + (1 << 14)] * _MULTIPLIERS[:, None]).min(axis=1))
    return (bytehash.mix(least) & np.uint64(255)).astype(np.uint8).tobytes()


def describe(docs: DataFrame, runs: int) -> DataFrame:
    """Digest, sketch and paths of the shingle set of every text (NULL without words)."""

    def run(batches):
        for batch in batches:
            for part in pa.Table.from_batches([batch]).to_batches(max_chunksize=500):
                rows = []
                for data in bytehash.text_views(part.column("_text")):
                    s = bytehash.shingles(data, WORDS)
                    rows.append((hashlib.blake2b(s.tobytes(), digest_size=16).digest(), sketch(s), chosen_paths(s, runs).view(np.int64)) if len(s) else (None, None, None))
                if rows:
                    kinds = [pa.binary(), pa.binary(), pa.list_(pa.int64())]
                    yield pa.RecordBatch.from_arrays([part.column("_doc"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], names=["_doc", "digest", "sketch", "paths"])

    return docs.mapInArrow(run, f"_doc {docs.schema['_doc'].dataType.simpleString()}, digest binary, sketch binary, paths array<bigint>")


def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sketches may belong to similar sets."""
    return (a == b).sum(axis=-1) >= MAYBE * SKETCH


def roots(near: np.ndarray) -> np.ndarray:
    """Least index in the component of each row of a symmetric matrix of links."""
    own = np.arange(len(near))
    root = own.copy()
    left = np.ones(len(near), bool)
    for start in own:
        if left[start]:
            front = np.array([start])
            left[start] = False
            while len(front):
                root[front] = start
                front = np.flatnonzero(near[front].any(axis=0) & left)
                left[front] = False
    return root


def compare_buckets(members: DataFrame) -> DataFrame:
    """Links (a, b) that connect the sets of each bucket whose sketches are alike."""
    kind = members.schema["_doc"].dataType.simpleString()

    def links(table: pa.Table):
        """Links within the buckets of a table sorted by path."""
        path = table.column("path").to_numpy()
        codes = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)
        edges = np.flatnonzero(np.concatenate([[True], path[1:] != path[:-1], [True]]))
        sizes, pairs = np.diff(edges), []
        own = np.repeat(sizes, sizes)
        for step in range(1, 8):  # buckets of up to eight sets, all at once
            i = np.flatnonzero((path[:-step] == path[step:]) & (own[:-step] <= 8)) if len(path) > step else np.zeros(0, int)
            i = i[alike(codes[i], codes[i + step])]
            pairs.append((i, i + step))
        for start, size in zip(edges[:-1][sizes > 8], sizes[sizes > 8]):
            c = codes[start : start + size]
            near = np.empty((size, size), bool)
            for at in range(0, size, 64):
                near[at : at + 64] = alike(c[at : at + 64, None], c[None])
            root = roots(near)
            i = np.flatnonzero(root != np.arange(size))
            pairs.append((start + i, start + root[i]))
        a, b = (np.concatenate(side) for side in zip(*pairs))
        docs = table.column("_doc").combine_chunks()
        return pa.RecordBatch.from_arrays([docs.take(pa.array(a)), docs.take(pa.array(b))], names=["a", "b"])

    def run(batches):
        held, rows = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            rows += batch.num_rows
            path = batch.column("path").to_numpy()
            cut = int(np.searchsorted(path, path[-1]))  # the last bucket may go on in the next batch
            if rows > 20_000 and cut:
                yield links(pa.Table.from_batches([*held[:-1], batch.slice(0, cut)]))
                held, rows = [batch.slice(cut)], batch.num_rows - cut
        if held:
            yield links(pa.Table.from_batches(held))

    return members.repartition("path").sortWithinPartitions("path").mapInArrow(run, f"a {kind}, b {kind}")


def similar_groups(sets: DataFrame, folder: str) -> DataFrame:
    """Groups of different sets that may be similar: node and root."""
    paths = sets.select("_doc", F.explode("paths").alias("path"))
    longest = F.col("path").bitwiseAND(F.lit(3)) == STEPS
    sizes = paths.groupBy("path").agg(F.count(F.lit(1)).alias("size")).where((F.col("size") > 1) & ((F.col("size") <= SMALL) | longest))
    shared = saved(paths.join(sizes, "path"), f"{folder}/buckets")
    found = compare_buckets(shared.where(F.col("size") <= LARGE).join(sets.select("_doc", "sketch"), "_doc").select("path", "_doc", "sketch"))
    # What longest paths leave in still larger buckets is compared exactly as one group.
    rest = shared.where(F.col("size") > LARGE)
    first = rest.groupBy("path").agg(F.min("_doc").alias("b"))
    return components(found.unionByName(rest.join(first, "path").select(F.col("_doc").alias("a"), "b")), f"{folder}/groups")


def compare_groups(texts: DataFrame) -> DataFrame:
    """Exact links inside each block of texts.

    ``texts`` has group, left and right (block numbers), side, copies, _doc and
    _text.  Returns for each text its number of similar texts (copies counted)
    and the least text that it is linked with in this block.
    """
    kind = texts.schema["_doc"].dataType.simpleString()

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        docs, sides, copies, sets = [r[0] for r in rows], np.array([r[1] for r in rows]), np.array([r[2] for r in rows]), [r[3] for r in rows]
        sizes = np.array([len(s) for s in sets])
        values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, common = np.repeat(np.arange(len(sets)), sizes), counts[codes] > 1
        column = (np.cumsum(counts > 1) - 1)[codes[common]]
        owner, both = owner[common], np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
            a, b = np.searchsorted(column, [at, at + 2048])
            has = np.zeros((len(sets), 2048), np.float32)
            has[owner[a:b], column[a:b] - at] = 1
            both += has @ has.T
        near = both.astype(np.float64) * (1 + SIMILARITY) >= SIMILARITY * (sizes[:, None] + sizes[None]) - 1e-6
        np.fill_diagonal(near, False)
        root = roots(near)
        # In a block of two sides, pairs within a side are counted in that side's own block.
        counted = near & (sides[:, None] != sides[None]) if (sides == 1).any() else near
        links = counted @ copies
        nodes = pa.array(docs, doc_type[0])
        return pa.RecordBatch.from_arrays([nodes, nodes.take(pa.array(root)), pa.array(links.astype(np.int64))], names=["_doc", "root", "links"])

    doc_type: list[pa.DataType] = []

    def run(batches):
        held, last = [], None
        for batch in batches:
            doc_type[:] = [batch.column("_doc").type]
            keys = zip(*(batch.column(c).to_pylist() for c in ("group", "left", "right")))
            rows = zip(batch.column("_doc").to_pylist(), batch.column("side").to_pylist(), batch.column("copies").to_pylist(), bytehash.text_views(batch.column("_text")))
            for key, (doc, side, copies, data) in zip(keys, rows):
                if key != last and held:
                    yield compare(held)
                    held = []
                last = key
                held.append((doc, side, copies, bytehash.shingles(data, WORDS)))
        if held:
            yield compare(held)

    keys = ["group", "left", "right"]
    return texts.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, f"_doc {kind}, root {kind}, links bigint")


def in_blocks(groups: DataFrame) -> DataFrame:
    """Deal the members of each group to blocks, and pair the blocks: left, right and side.

    A group of up to ``BLOCK`` members is one block; of larger ones, every two
    blocks meet once, and each block meets itself.
    """
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = groups.join(sizes, "root").select("node", "root", blocks.alias("blocks"), mine.alias("mine"))
    other = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return other.select(
        "node", F.struct("root").alias("group"), F.least("mine", "other").alias("left"), F.greatest("mine", "other").alias("right"),
        (F.col("mine") > F.col("other")).cast("int").alias("side"),
    )


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class and number of links of every text.

    Returns the id column, content (hash of the text), class_id and
    class_content (id and content of the text that stands for the class: the
    least id of texts linked directly or through others, of equal ids the least
    content) and n_links (texts that are similar to this one, copies counted).  NULL texts and texts
    without words are alone in their class; a text of fewer than ``WORDS``
    words is one shingle.  Rows that repeat both id and text count as one text
    and each get a row.
    """
    folder = run_dir(docs.sparkSession, "jaccard-join")
    text = text_of(text_col)
    texts = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("content")).alias("_doc"), text.alias("_text"))
    sets = saved(describe(texts, runs_needed()), f"{folder}/sets")
    named = sets.select("_doc", "digest").where("digest is not null").distinct()
    equal = saved(named.groupBy("digest").agg(F.min("_doc").alias("first"), F.count(F.lit(1)).alias("copies")), f"{folder}/equal")
    firsts = saved(sets.join(equal.select(F.col("first").alias("_doc")), "_doc", "left_semi").dropDuplicates(["_doc"]), f"{folder}/firsts")
    groups = in_blocks(similar_groups(firsts, folder))
    members = groups.join(equal.select(F.col("first").alias("node"), "copies"), "node")
    placed = texts.join(members, F.col("_doc") == F.col("node")).select("group", "left", "right", "side", "copies", "_doc", "_text")
    compared = saved(compare_groups(placed), f"{folder}/compared")
    links = compared.groupBy("_doc").agg(F.sum("links").alias("links"))
    classes = components(compared.select(F.col("_doc").alias("a"), F.col("root").alias("b")), f"{folder}/classes")
    found = equal.join(links, F.col("first") == F.col("_doc"), "left").drop("_doc").join(classes, F.col("first") == F.col("node"), "left")
    known = found.select("digest", F.coalesce("root", "first").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    own = sets.select("_doc", "digest").join(known, "digest", "left").withColumn("class", F.coalesce("class", "_doc"))
    return own.select(
        F.col("_doc.id").alias(id_col), F.col("_doc.content").alias("content"),
        F.col("class.id").alias("class_id"), F.col("class.content").alias("class_content"), F.coalesce("links", F.lit(0)).alias("n_links"),
    )


def one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id and text stand for their class, with all their columns.

    Ids may be NULL or shared by different texts.
    """
    joined = join_similar(docs, id_col, text_col)
    stands = F.col(id_col).eqNullSafe(F.col("class_id")) & (F.col("content") == F.col("class_content"))
    kept = joined.where(stands).select(F.col(id_col).alias("_id"), F.col("content").alias("_content"))
    rows = docs.withColumn("_hash", F.xxhash64(text_of(text_col)))
    return rows.join(kept, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_content")), "left_semi").drop("_hash")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of similar documents."""
    return join_similar(read_table(spark, tables_dir, "documents")).drop("content", "class_content")
