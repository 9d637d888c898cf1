"""Audit of how differently the sources of each language use its words.

Every (language, source) group and every language as a whole gets a price for each
term from how often the term occurs there.  Two sources differ by the sum of
the differences between their prices over all terms.  That sum needs no pass over
the terms for each pair: it follows from the joint table of the two sources, which
says how many terms have count i in the one and count j in the other.

All joint tables come out of one matrix product.  A block of terms makes a matrix of
zeros and ones with a column for each (source, count) that occurs; its
transpose times itself holds the joint table of every two sources.  Blocks hold
some ``BLOCK`` terms of similar frequency and the columns of some ``BLOCK`` sources a
side, so each product is small, exact and a task's work of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill.llm.common import read_table, run_dir, saved
from feedmill.llm.words import LETTERS, closed_text, find_words, pieces
from feedmill.session import bounded_broadcast

# Documents of a language that must hold a term for it to count.
MIN_DOCUMENTS = 30
# Occurrences added to every count, and what all prices of a group add up to (about).
ADDED = 5
SCALE = 10**9
# Terms listed for each source.
TOP_TERMS = 50
# Terms, and sources on either side, of one matrix product.
BLOCK = 64
# Text whose terms are counted at once, in bytes.  The arrays of its words take some 16 times as much memory.
COUNTED_BYTES = 4 << 20


def price(count: int, size: int, terms: int) -> int:
    """Price of a term that occurs ``count`` times among ``size`` occurrences of ``terms`` terms."""
    return 1 + SCALE * (count + ADDED) // (size + ADDED * terms)


def _price(count: str, size: str, terms: str) -> Column:
    return F.expr(f"1 + {SCALE} * cast({count} + {ADDED} as decimal(20, 0)) div ({size} + {ADDED} * {terms})")


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences n of each term in each (lang, source), and how many documents hold it.

    Every group also has one row with a NULL term, so that none is lost.
    """

    def run(batches):
        for piece in pieces(batches, "_text", COUNTED_BYTES):
            words = find_words(piece.column("_text"), LETTERS)
            lang, source = piece.column("lang").dictionary_encode(), piece.column("source").dictionary_encode()
            pair = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            groups, group = np.unique(pair, return_inverse=True)
            known = max(len(words.known), 1)
            # Terms of each document first, then of each group.
            held, times = np.unique(words.row_of_word() * known + words.codes, return_counts=True)
            found, place = np.unique(group[held // known] * known + held % known, return_inverse=True)
            of = np.append(found // known, np.arange(len(groups)))
            terms = pa.concat_arrays([words.known.take(pa.array(found % known)).cast(pa.string()), pa.nulls(len(groups), pa.string())])
            zeros = np.zeros(len(groups), np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    lang.dictionary.take(pa.array(groups[of] // len(source.dictionary))),
                    source.dictionary.take(pa.array(groups[of] % len(source.dictionary))),
                    terms,
                    pa.array(np.append(np.bincount(place, weights=times, minlength=len(found)).astype(np.int64), zeros)),
                    pa.array(np.append(np.bincount(place, minlength=len(found)), zeros)),
                ],
                names=["lang", "source", "term", "n", "documents"],
            )

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], closed_text().alias("_text"))
    counted = texts.mapInArrow(run, "lang string, source string, term string, n bigint, documents bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _levels(counts: np.ndarray, sizes: list[int], terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a matrix of counts (term, source): a 0/1 matrix with a column for each
    (source, count), the first column of each source, and the price of each column."""
    columns, starts, prices = [], [], []
    for source, size in enumerate(sizes):
        levels, level = np.unique(counts[:, source], return_inverse=True)
        starts.append(len(prices))
        columns.append(np.eye(len(levels), dtype=np.float32)[level])
        prices += [price(int(c), size, terms) for c in levels]
    return np.concatenate(columns, axis=1), np.array(starts), np.array(prices, np.int64)


def price_differences(left: np.ndarray, right: np.ndarray, left_sizes: list[int], right_sizes: list[int], terms: int) -> np.ndarray:
    """Sum over the terms of the difference in price, for each source on the left and on the right.

    ``left`` and ``right`` hold counts (term, source) of the same, fewer than 2**24, terms.
    """
    out = np.zeros((len(left_sizes), len(right_sizes)), np.int64)
    if not len(left):
        return out
    a, a_starts, a_prices = _levels(left, left_sizes, terms)
    b, b_starts, b_prices = _levels(right, right_sizes, terms)
    for source, start in enumerate(a_starts):
        own = slice(start, a_starts[source + 1] if source + 1 < len(a_starts) else None)
        joint = (a[:, own].T @ b).astype(np.int64)
        out[source] = np.add.reduceat((joint * np.abs(a_prices[own, None] - b_prices)).sum(axis=0), b_starts)
    return out


def _multiply(blocks: DataFrame) -> DataFrame:
    """Price differences between every two sources of each block: lang, source, item and value."""

    def run(batches):
        for batch in batches:
            out = []
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                sides = [{s["source"]: k for k, s in enumerate(row[side])} for side in ("left", "right")]
                terms = {term: k for k, term in enumerate(sorted({e["term"] for e in row["entries"]}))}
                counts = [np.zeros((len(terms), len(side)), np.int64) for side in sides]
                for e in row["entries"]:
                    for side, table in zip(sides, counts):
                        if e["source"] in side:
                            table[terms[e["term"]], side[e["source"]]] = e["n"]
                values = price_differences(*counts, *([s["size"] for s in row[side]] for side in ("left", "right")), row["terms"])
                for a, i in sides[0].items():
                    out += [(row["lang"], a, b, int(values[i, k])) for b, k in sides[1].items() if a != b]
                    if row["first"] != row["second"]:
                        out += [(row["lang"], b, a, int(values[i, k])) for b, k in sides[1].items()]
            if out:
                kinds = [pa.string(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["lang", "source", "item", "value"])

    return blocks.mapInArrow(run, "lang string, source string, item string, value bigint")


def _blocks(used: DataFrame, sources: DataFrame, folder: str) -> DataFrame:
    """The matrices to multiply: counts of a block of terms in two blocks of sources.

    ``used`` has the counts of all terms that are priced (lang, source, term, n, total),
    ``sources`` every group with its size and its language's number of terms.
    """
    parts = lambda n: F.ceil(n / BLOCK).cast("int")
    dealt = lambda column, n: F.pmod(F.xxhash64(column), F.col(n)).cast("int")
    wide = sources.groupBy("lang").agg(parts(F.count(F.lit(1))).alias("wide"), F.max("terms").alias("terms"))
    placed = sources.join(wide.drop("terms"), "lang").withColumn("block", dealt("source", "wide"))
    sides = placed.groupBy("lang", "block").agg(F.array_sort(F.collect_list(F.struct("source", "size"))).alias("side"))

    # Terms of similar frequency share a block: they have few different counts.
    binary = used.withColumn("digits", F.length(F.bin("total")))
    tall = saved(binary.groupBy("lang", "digits").agg(parts(F.count_distinct("term")).alias("tall")), f"{folder}/tall")
    # At most 63 rows for each language.  A shuffle would send all its terms of one frequency to one task.
    counts = binary.join(bounded_broadcast(tall, tall.count()), ["lang", "digits"]).select("lang", "digits", dealt("term", "tall").alias("part"), "term", "source", "n")
    # Every two blocks of sources meet in every block of terms, and once without any.
    upto = lambda first: F.explode(F.sequence(first, F.col("wide") - 1))
    every = wide.withColumn("first", upto(F.lit(0))).withColumn("second", upto(F.col("first"))).drop("wide", "terms")
    key = ["lang", "first", "second", "digits", "part"]
    entries = counts.join(placed.select("lang", "source", "wide", "block"), ["lang", "source"]).withColumn("other", upto(F.lit(0)))
    entries = entries.withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
    # A term that neither side uses has prices as well: an entry without a source stands for it.
    unused = counts.select("lang", "digits", "part", "term").distinct().join(every, "lang").withColumns({"source": F.lit(None).cast("string"), "n": F.lit(0).cast("bigint")})
    # Dealt by the whole key: by a part of it, all terms of a language could come to one task.
    entries = entries.select(*key, "term", "source", "n").unionByName(unused).repartition(*key)
    filled = entries.groupBy(*key).agg(F.collect_list(F.struct("term", "source", "n")).alias("entries")).drop("digits", "part")
    blocks = filled.union(every.select("lang", "first", "second", F.array().cast(filled.schema["entries"].dataType))).join(wide.select("lang", "terms"), "lang")
    for side, place in (("left", "first"), ("right", "second")):
        blocks = blocks.join(sides.select("lang", F.col("block").alias(place), F.col("side").alias(side)), ["lang", place])
    return blocks


def compare_sources(docs: DataFrame) -> DataFrame:
    """How far each source is from the others of its language, and the terms it overuses.

    Returns lang, source, part, item, value and rank (from 1 by falling value, then
    item).  Part ``pair`` has each other source of the language, part ``term`` the
    ``TOP_TERMS`` terms whose price most exceeds that in the whole language.  Terms are runs of
    letters, A-Z read as a-z; only those in ``MIN_DOCUMENTS`` documents of the language
    have a price.  NULL text, lang and source count as empty text.  A language without
    such terms has pairs of value 0; a language's only source has none.  Repeated
    rows all count; an empty table gives no rows.
    """
    folder = run_dir(docs.sparkSession, "source-divergence")
    counts = saved(count_terms(docs), f"{folder}/counts")
    kept = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("documents").alias("documents"))
    used = saved(counts.drop("documents").join(kept.where(F.col("documents") >= MIN_DOCUMENTS).drop("documents"), ["lang", "term"]), f"{folder}/used")
    langs = used.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_size"))
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = counts.where("term is null").select("lang", "source")
    sources = groups.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["size", "terms", "lang_size"])
    sources = saved(sources, f"{folder}/sources")

    pairs = _multiply(_blocks(used, sources, folder)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    above = _price("n", "size", "terms") - _price("total", "lang_size", "terms")
    terms = used.join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), above.alias("value")).where("value > 0")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").union(ranked(terms, "term").where(F.col("rank") <= TOP_TERMS))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return compare_sources(read_table(spark, tables_dir, "documents"))
