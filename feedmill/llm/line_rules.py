"""Quality rules on words and lines, with line counts across documents.

A line that many of a host's documents carry is page furniture:
navigation, licence notes, templates.  Lines are hashed in normal form, the
distinct documents of each host that hold a line are counted, lines above the
limit are taken out, and documents of which too little is left are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm.common import SPACES, WORD, let, read_table, run_dir, saved, text_of

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# A line is furniture in more than this share of its host's documents, and in
# this many at least.
LINE_SHARE = 0.01
LINE_DOCUMENTS = 10
# A document is depleted when less than this share of its words is left.
WORDS_LEFT = 0.3

SYMBOLS = r"[#*$%&|<>]"


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words inside windows that occur twice or more in the text, the first time included."""

    def covered(starts: Column) -> Column:
        # Starts in order: each window adds the words that the one before it lacks.
        none = F.struct(F.lit(-window).cast("int").alias("last"), F.lit(0).alias("sum"))
        step = lambda acc, at: F.struct(at.alias("last"), (acc["sum"] + F.least(F.lit(window), at - acc["last"])).alias("sum"))
        return F.aggregate(starts, none, step, lambda acc: acc["sum"])

    def repeats(placed: Column) -> Column:
        # In hash order, equal windows stand side by side.
        same = lambda x, i: F.coalesce(F.get(placed, i)["h"] == x["h"], F.lit(False))
        found = F.filter(placed, lambda x, i: same(x, i + 1) | same(x, i - 1))
        return covered(F.array_sort(F.transform(found, lambda x: x["i"])))

    def of_hashes(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(placed, repeats))

    def of_words(each: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(each) - window), lambda i: F.xxhash64(*[F.get(each, i + k) for k in range(window)]))
        return F.when(F.size(each) < window, F.lit(0)).otherwise(let(windows, of_hashes))

    return let(F.transform(words, lambda w: F.xxhash64(w)), of_words)


def line_hash(line: Column) -> Column:
    """Hash of a line in lower case with single spaces."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]+", " "))))


def measure(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Figures of each text and the hashes of its lines, in one pass over the texts."""
    text = text_of(text_col)
    words = let(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lambda w: F.struct(F.size(w).cast("bigint").alias("n"), repeated_words(w).cast("bigint").alias("repeated")),
    )
    full = let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        lambda lines: F.struct(
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("copies"),
            F.transform(lines, lambda line: F.struct(line_hash(line).alias("hash"), F.regexp_count(line, F.lit(WORD)).alias("words"))).alias("each"),
        ),
    )
    return docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col(host_col).cast("string")), F.lit("")).alias("host"),
        F.xxhash64(text).alias("content"),
        F.col(text_col).alias("text"),
        F.length(F.translate(text, SPACES, "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        words.alias("w"),
        full.alias("lines"),
    )


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Figures and verdict of every document.

    Returns the id column, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, words_left (words outside lines that are
    furniture) and text_left (the text without these lines).  Equal texts count as one document of their host, so copies
    do not make a line common.  NULL texts have no words and fail; rows with a
    NULL host form a host of their own; repeated rows each get a row; an empty
    table gives an empty result.
    """
    measured = saved(measure(docs, id_col, text_col, host_col), f"{run_dir(docs.sparkSession, 'line-rules')}/measured", "zstd")
    text = ["host", "content"]
    held = measured.select(*text, F.explode(F.array_distinct("lines.each.hash")).alias("line")).distinct()
    spread = held.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") >= LINE_DOCUMENTS)
    hosts = measured.select(*text).distinct().groupBy("host").agg(F.count(F.lit(1)).alias("of"))
    furniture = spread.join(hosts, "host").where(F.col("documents") > F.col("of") * LINE_SHARE).select("host", "line")
    # Each text gets the furniture that it holds itself, however much its host has.
    common = held.join(furniture, ["host", "line"]).groupBy(*text).agg(F.collect_list("line").alias("common"))
    left = F.aggregate(
        "lines.each", F.lit(0), lambda acc, line: acc + F.when(F.coalesce(F.array_contains("common", line["hash"]), F.lit(False)), 0).otherwise(line["words"])
    )
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("common", line_hash(line))), "\n")
    n, repeated = F.col("w.n"), F.col("w.repeated")
    failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n)
    return (
        measured.join(common, text, "left")
        .withColumn("words_left", left.cast("bigint"))
        .select(
            F.col("id").alias(id_col), n.alias("n_words"), "word_chars", "n_symbols", F.col("lines.copies").alias("n_dup_lines"), repeated.alias("n_repeat_words"),
            failed.alias("base_failed"), (~failed & (F.col("words_left") >= WORDS_LEFT * n)).alias("kept"), "words_left",
            F.when(F.col("common").isNull(), F.col("text")).otherwise(rest).alias("text_left"),
        )
    )


def line_frequency_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return judge(read_table(spark, tables_dir, "documents")).drop("text_left")
