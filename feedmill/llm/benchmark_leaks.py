"""Finds benchmark passages in documents with suffix arrays, and removes the documents.

Every task sorts the suffixes (by word) of the documents that it reads, one shard
of some ``words.PIECE_BYTES`` at a time.  Each suffix of each benchmark item is then
searched for in the shard by bisection, one word after another.  Where the
search narrows down, the suffixes left behind share exactly the words matched so
far: that gives every place of a match together with its full length.  Documents are
never shuffled.

A document word is hit when it lies in a match of ``WINDOW`` words or more, or in
one of a whole item that is shorter than that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmill.llm.common import read_table, run_dir, saved
from feedmill.llm.suffix_arrays import sort_suffixes
from feedmill.llm.words import LETTERS_AND_DIGITS, closed_text, find_words, pieces

WINDOW = 10
# Benchmark text that tasks hold at once, in bytes; a larger benchmark takes several passes.
BLOCK_BYTES = 32 << 20
# Matches that are spread out at once.
MATCHES_AT_ONCE = 4 << 20


def _bisect(text: np.ndarray, order: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """First place in each [low, high) of ``order`` whose suffix has at least ``letter`` at ``depth``."""
    low, high = low.copy(), high.copy()
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) >> 1
        less = text[np.minimum(order[middle] + depth, len(text) - 1)] < letter[left]
        low[left[less]] = middle[less] + 1
        high[left[~less]] = middle[~less]
        left = left[low[left] < high[left]]
    return low


def find_matches(text: np.ndarray, order: np.ndarray, item: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Every place in ``text`` where one of the suffixes item[start:end] matches at least ``least`` letters.

    Yields (suffixes, first places in ``order``, numbers of places, length of these matches).
    The last letter of ``text`` must occur in no item.
    """
    live, low, high, depth = np.arange(len(starts)), np.zeros(len(starts), np.int64), np.full(len(starts), len(text)), 0
    while len(live):
        at = starts[live] + depth
        letter = np.where(at < ends[live], item[np.minimum(at, len(item) - 1)], -1)
        new_low = _bisect(text, order, depth, low, high, letter)
        new_high = _bisect(text, order, depth, new_low, high, letter + 1)
        long = depth >= least[live]
        for a, b in ((low, new_low), (new_high, high)):
            some = long & (a < b)
            if some.any():
                yield live[some], a[some], (b - a)[some], depth
        more = new_low < new_high
        live, low, high, depth = live[more], new_low[more], new_high[more], depth + 1


@dataclass(frozen=True)
class Benchmark:
    """Words of a block of items: those of item k are words[ends[k - 1]:ends[k]]."""

    ids: list[str | None]
    words: pa.Array
    ends: np.ndarray

    @property
    def longest(self) -> int:
        return int(np.diff(self.ends, prepend=0).max(initial=0))


def _benchmark_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[Benchmark, bool]]:
    """The benchmark in blocks of about ``BLOCK_BYTES``, each small enough to send to every task, and whether it is the last."""
    rows = items.select(F.col(id_col).cast("string").alias("id"), closed_text(text_col).alias("text")).distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        found = find_words(pa.array([r["text"] for r in part], pa.large_string()), LETTERS_AND_DIGITS)
        yield Benchmark([r["id"] for r in part], found.known.take(pa.array(found.codes)), found.rows), block == blocks - 1


def _hits(text: np.ndarray, row: np.ndarray, benchmark: Benchmark, codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Longest match from each word of a shard, and the distinct pairs (row, item) as row * items + item."""
    item = np.repeat(np.arange(len(benchmark.ids)), np.diff(benchmark.ends, prepend=0))
    ends = benchmark.ends[item]
    sizes = np.diff(benchmark.ends, prepend=0)[item]
    least = np.minimum(window, sizes)
    starts = np.arange(len(item))
    starts = starts[starts + least <= ends]
    reach, pairs = np.zeros(len(text), np.int64), [np.zeros(0, np.int64)]
    order = sort_suffixes(text, benchmark.longest + 1)
    for suffixes, first, counts, length in find_matches(text, order, codes, starts, ends[starts], least[starts]):
        at = 0
        while at < len(counts):  # a slice of suffixes with a bounded number of places, or one suffix
            stop = max(at + 1, int(np.searchsorted(np.cumsum(counts[at:]), MATCHES_AT_ONCE)) + at)
            n = counts[at:stop]
            places = order[np.repeat(first[at:stop] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            # Lengths only grow from one step of the search to the next.
            reach[places] = length
            pairs.append(np.unique(row[places] * len(benchmark.ids) + np.repeat(item[starts[suffixes[at:stop]]], n)))
            at = stop
        if len(pairs) > 64:
            pairs = [np.unique(np.concatenate(pairs))]
    return reach, np.unique(np.concatenate(pairs))


SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


def _search(benchmark: Benchmark, window: int, schema: T.StructType, keep_text: bool):
    def run(batches):
        for piece in pieces(batches, "_text"):
            words = find_words(piece.column("_text"), LETTERS_AND_DIGITS)
            row, before = words.row_of_word(), np.append(0, words.rows)
            # Word w of row r lies at place w + r: 0 closes every text, and no word is 0.
            text = np.zeros(len(row) + piece.num_rows, np.int64)
            at = np.arange(len(row)) + row
            text[at] = words.codes.astype(np.int64) + 1
            codes = pc.fill_null(pc.index_in(benchmark.words, value_set=words.known), -2).to_numpy(zero_copy_only=False).astype(np.int64) + 1
            text_row = np.repeat(np.arange(piece.num_rows), np.diff(before) + 1)
            reach, pairs = _hits(text, text_row, benchmark, codes, window)
            starts = np.flatnonzero(reach)
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, starts, 1)
            np.subtract.at(edges, starts + reach[starts], 1)
            hit = np.zeros(len(text) + 1, bool)
            hit[:-1] = np.cumsum(edges[:-1]) > 0
            for r, spans in enumerate(piece.column("spans").to_pylist()):  # found by earlier passes
                for span in spans:
                    hit[before[r] + r + span["start"] : before[r] + r + span["end"]] = True
            turns = np.flatnonzero(np.diff(hit, prepend=False))
            spans: list[list[dict]] = [[] for _ in range(piece.num_rows)]
            for start, end in zip(turns[::2].tolist(), turns[1::2].tolist()):
                r = int(text_row[start])
                spans[r].append({"start": start - int(before[r]) - r, "end": end - int(before[r]) - r})
            items = piece.column("items").to_pylist()
            for r, k in zip((pairs // max(len(benchmark.ids), 1)).tolist(), (pairs % max(len(benchmark.ids), 1)).tolist()):
                items[r].append(benchmark.ids[k])
            new = {
                "n_words": pa.array(np.diff(before), pa.int64()),
                "longest": pa.array(np.maximum(piece.column("longest").to_numpy(), np.maximum.reduceat(reach, before[:-1] + np.arange(piece.num_rows)))),
                "spans": pa.array(spans, piece.schema.field("spans").type),
                "items": pa.array([sorted({i for i in found if i is not None}) for found in items], pa.list_(pa.string())),
            }
            names = [name for name in schema.names if keep_text or name != "_text"]
            yield pa.RecordBatch.from_arrays([new[n] if n in new else piece.column(n) for n in names], names=names)

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, keep: list[str], text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """What every document shares with a benchmark.

    Returns row (a struct of the columns ``keep``), n_words, longest (the longest match,
    in words), spans (stretches of hit words: start, end) and items (sorted distinct ids, as text,
    of the items matched).  Words are runs of letters and digits, A-Z read as a-z.  NULL, empty
    and wordless texts match nothing, on either side.  Rows that repeat are judged alike, each
    for itself; items that share an id count as one, and an item without an id marks
    words but is not listed.  Without a benchmark nothing is hit.
    """
    found = T.StructType(
        [
            T.StructField("row", T.StructType([docs.schema[c] for c in keep])),
            T.StructField("_text", T.StringType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("longest", T.LongType()),
            T.StructField("spans", T.ArrayType(SPAN)),
            T.StructField("items", T.ArrayType(T.StringType())),
        ]
    )
    none = [F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("longest")]
    none += [F.array().cast(found[c].dataType).alias(c) for c in ("spans", "items")]
    rows = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), closed_text(text_col).alias("_text"), *none)
    folder = run_dir(docs.sparkSession, "benchmark-leaks")
    for number, (block, last) in enumerate(_benchmark_blocks(benchmark, item_col, item_text_col)):
        if last:
            schema = T.StructType([f for f in found if f.name != "_text"])
            return rows.mapInArrow(_search(block, window, schema, False), schema)
        rows = saved(rows.mapInArrow(_search(block, window, found, True), found), f"{folder}/pass-{number}")


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, with all their columns."""
    return find_leaks(docs, benchmark, docs.columns).where(F.size("spans") == 0).select("row.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages, and in which items."""
    found = find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), ["doc_id"])
    hit = F.reduce("spans", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "row.doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
