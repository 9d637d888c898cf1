"""Mixing sources to target weights in fixed-length blocks.

The words of each source, document after document in a pseudorandom order, are
packed into blocks of equal length.  The mix is a row of output shards with
equally many slots.  Every shard draws how many of its slots each source fills;
a source's slots, counted through all shards, walk over its blocks by a
pseudorandom permutation of the block indexes, a new one for each pass, and
the join on the block index tells which pieces of documents a slot takes.  They
are cut from the texts and joined to the text of the slot.  All draws come from
hashes, so reruns agree.

Shards draw by systematic sampling: one random offset places a shard's slots
evenly on the unit interval, which the sources divide by weight.  Counts have
the means of multinomial draws, but stay within one slot of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill.llm.common import WORD, let, read_table, run_dir, saved, text_of

BLOCK_WORDS = 64
SHARD_SLOTS = 8192
MAX_PASSES = 3
WEIGHTS = (5, 2, 1)

# A word with the white space before it, the last one also with what follows:
# together they are the whole text.
SPACED_WORD = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++(?:[\x20\x09-\x0D]++\z)?"

# Groups in which the documents of one source are lined up side by side.
LANES = 1024

# Primes above any number of blocks: taken modulo that number they have no
# factor in common with it, so multiplying by them permutes the indexes.
MULTIPLIERS = (2305843009213693951, 2305843009213693921, 2305843009213693907, 2305843009213693723)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_PASSES) -> DataFrame:
    """Words to take from each source; one row per source.

    Weights go round the sources in code point order, NULL last.  All sources
    together are to give as many words as they have.  A source stops at ``most``
    times its size and the others share the excess by weight: with sources in
    the order in which they reach their limit, the first whose fair share lies
    below its limit sets the share of all that follow.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), ((F.row_number().over(every) - 1) % len(weights) + 1).cast("int"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    share = (F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .select("source", "source_size", F.row_number().over(every).alias("source_no"), weight.alias("weight"), (F.col("source_size") * most).alias("limit"))
        .withColumn("share", share)
        .withColumn("share", F.min(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "source_no", "share"))).over(whole)["share"])
        .select("source", "source_no", "source_size", F.least(F.col("limit").cast("double"), F.coalesce(F.col("share") * F.col("weight"), F.lit(0.0))).alias("target"))
    )


def permuted(index: Column, n: Column, seed: Column) -> Column:
    """Where a pseudorandom permutation of the numbers below ``n`` puts ``index``."""
    times = F.element_at(F.array(*[F.lit(m) for m in MULTIPLIERS]), (F.pmod(seed, F.lit(len(MULTIPLIERS))) + 1).cast("int")) % n
    wide = lambda c: c.cast("decimal(19,0)")
    return ((wide(times) * wide(index) + wide(F.pmod(seed, n))) % wide(n)).cast("bigint")


def line_up(sizes: DataFrame) -> DataFrame:
    """Place of every document in its source's run of words: lane, place in the lane and first word."""
    lane = Window.partitionBy("source_no", "lane").orderBy("row.content", "row.id", "row.columns")
    placed = (
        sizes.withColumn("lane", F.pmod(F.xxhash64("row.id", "row.content"), F.lit(LANES)).cast("int"))
        .withColumn("place", F.row_number().over(lane))
        .withColumn("within", F.sum("size").over(lane.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    )
    lanes = placed.groupBy("source_no", "lane").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source_no").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = lanes.select("source_no", "lane", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    return placed.join(starts, ["source_no", "lane"]).withColumn("first", F.col("start") + F.col("within")).drop("start", "within")


def fill_slots(targets: DataFrame, block: int, shard_slots: int) -> DataFrame:
    """Every slot of the mix with the block that fills it: shard, slot, source_no, block.

    Slots are numbered from 0 in each shard, in an order that mixes the sources.
    """
    size = F.col("source_size")
    blocks = F.ceil(size / block)
    whole = Window.partitionBy()
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    need = targets.where(size > 0).withColumn("blocks", blocks).withColumn("slots", F.col("target") * F.col("blocks") / size)
    parts = need.withColumn("all", F.ceil(F.sum("slots").over(whole))).withColumn("high", F.least(F.lit(1.0), F.sum("slots").over(upto) / F.sum("slots").over(whole)))
    parts = parts.withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0)))
    parts = parts.withColumn("high", F.when(F.col("source_no") == F.max("source_no").over(whole), 1.0).otherwise(F.col("high")))
    shards = parts.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("all") - 1) / shard_slots))))
    here = F.least(F.lit(shard_slots), F.col("all") - F.col("shard") * shard_slots)
    offset = F.pmod(F.xxhash64("shard", F.lit("offset")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    drawn = shards.withColumn("count", F.ceil(F.col("high") * here - offset) - F.ceil(F.col("low") * here - offset)).where("count > 0")
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    run = drawn.withColumn("from", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    others = Window.partitionBy("shard").orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    run = run.withColumn("skip", F.coalesce(F.sum("count").over(others), F.lit(0))).withColumn("filled", F.sum("count").over(Window.partitionBy("shard")))
    # A few rows grow into all slots: deal them to many tasks first.
    run = run.repartition(int(run.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_no", "shard")
    slots = run.select("shard", "source_no", "blocks", "filled", "from", "skip", F.explode(F.sequence(F.col("from"), F.col("from") + F.col("count") - 1)).alias("nth"))
    turn = F.floor(F.col("nth") / F.col("blocks"))
    slot = permuted(F.col("skip") + F.col("nth") - F.col("from"), F.col("filled"), F.xxhash64("shard", F.lit("order")))
    at = permuted(F.col("nth") % F.col("blocks"), F.col("blocks"), F.xxhash64("source_no", turn))
    # A rounded count can pass the limit by a slot or two; no block is taken more often than that.
    return slots.where(turn < MAX_PASSES).select("shard", slot.alias("slot"), "source_no", at.alias("block"))


def named_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` as row (id, content and a hash of all columns), _text and _doc (the other columns)."""
    text, column = text_of(text_col), lambda c: F.col(f"`{c}`")
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("content"), F.xxhash64(*[column(c) for c in docs.columns]).alias("columns"))
    # The type that saved rows have: with another one, a join would shuffle the texts again.
    kind = f"struct<id:{docs.schema[id_col].dataType.simpleString()},content:bigint,columns:bigint>"
    return docs.select(row.cast(kind).alias("row"), text.alias("_text"), F.struct(*[column(c) for c in docs.columns if c != text_col]).alias("_doc"))


def place_rows(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> tuple[DataFrame, DataFrame]:
    """Place of every row among the words of its source, and the targets of the sources."""
    folder = run_dir(docs.sparkSession, "source-mix")
    size = F.regexp_count("_text", F.lit(WORD)).cast("bigint")
    sizes = saved(named_rows(docs, id_col, text_col).select("row", F.col("_doc")[source_col].cast("string").alias("source"), size.alias("size")), f"{folder}/sizes")
    targets = saved(source_targets(sizes), f"{folder}/targets")
    known = targets.withColumnRenamed("source", "_source")
    numbered = sizes.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    return saved(line_up(numbered), f"{folder}/placed"), targets


def cut_pieces(docs: DataFrame, placed: DataFrame, targets: DataFrame, id_col: str, text_col: str, block: int, shard_slots: int) -> DataFrame:
    """The pieces of rows that the slots take.

    Returns shard, slot, source, source_no, lane and place (of the row), first
    (place of its first word in the source), words, text and _doc (the other
    columns of the row).
    """
    first, end = F.col("first"), F.col("first") + F.col("size")
    spread = placed.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(first / block), F.floor((end - 1) / block))))
    start = F.greatest(first, F.col("block") * block)
    pieces = spread.withColumn("skip", (start - first).cast("int")).withColumn("words", (F.least(end, (F.col("block") + 1) * block) - start).cast("int"))
    # Their number follows the input, which the planner cannot see in the few
    # rows that they come from; without the hint it would broadcast them.
    taken = pieces.join(fill_slots(targets, block, shard_slots).hint("merge"), ["source_no", "block"])
    of_row = ["row", "source", "source_no", "lane", "place", "first"]
    parts = taken.groupBy(*of_row).agg(F.collect_list(F.struct("shard", "slot", "skip", "words")).alias("parts"))
    # Rows that are equal in all columns have places of their own, but one text.
    texts = named_rows(docs, id_col, text_col).dropDuplicates(["row"])

    def cut(words: Column) -> Column:
        text = lambda p: F.array_join(F.slice(words, p["skip"] + 1, p["words"]), "")
        return F.transform("parts", lambda p: F.struct(p["shard"].alias("shard"), p["slot"].alias("slot"), p["words"].alias("words"), text(p).alias("text")))

    found = texts.join(parts.hint("merge"), "row").select(*of_row[1:], "_doc", F.explode(let(F.regexp_extract_all("_text", F.lit(SPACED_WORD), F.lit(0)), cut)).alias("part"))
    return found.select("part.*", *of_row[1:], "_doc")


def write_blocks(pieces: DataFrame, block: int) -> DataFrame:
    """Write the block of every slot: shard, slot, source, source_no, text and parts (lane, place and words of its rows)."""
    folder, slot = run_dir(pieces.sparkSession, "mixed-blocks"), ["shard", "slot", "source", "source_no"]
    cut = saved(pieces.drop("_doc"), f"{folder}/pieces", "zstd")
    # Most blocks are a single piece; only the others have to be brought together.
    whole = cut.where(F.col("words") == block).select(*slot, "text", F.array(F.struct("lane", "place", "words")).alias("parts"))
    parts = F.array_sort(F.collect_list(F.struct("first", "lane", "place", "words", "text")))
    joined = cut.where(F.col("words") < block).groupBy(*slot).agg(parts.alias("parts")).select(
        *slot, F.array_join("parts.text", "\n").alias("text"),
        F.transform("parts", lambda p: F.struct(p["lane"].alias("lane"), p["place"].alias("place"), p["words"].alias("words"))).alias("parts"),
    )
    return whole.unionByName(saved(joined, f"{folder}/joined", "zstd"))


def mixed_blocks(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    block: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
) -> DataFrame:
    """The mix: shard, slot, source and text of every block.

    Texts keep their white space; where a block goes on with another document,
    a new line begins.  The last block of a source can be shorter than others.
    """
    placed, targets = place_rows(docs, id_col, text_col, source_col)
    return write_blocks(cut_pieces(docs, placed, targets, id_col, text_col, block, shard_slots), block).select("shard", "slot", "source", "text")


def mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    block: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
) -> DataFrame:
    """Write the mix, and tell how much of every document it takes.

    Returns the id column, content (hash of the text), size (words),
    source_size, target (words to take from its source) and taken (words taken,
    repeats counted), one row for every input row.  NULL and empty texts have
    size 0 and give nothing; a NULL source is a source of its own; an empty
    table gives an empty result.
    """
    placed, targets = place_rows(docs, id_col, text_col, source_col)
    blocks = write_blocks(cut_pieces(docs, placed, targets, id_col, text_col, block, shard_slots), block)
    row = ["source_no", "lane", "place"]
    taken = blocks.select("source_no", F.explode("parts").alias("part")).groupBy("source_no", "part.lane", "part.place").agg(F.sum("part.words").alias("taken"))
    return placed.join(taken, row, "left").select(
        F.col("row.id").alias(id_col), F.col("row.content").alias("content"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    block: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
) -> DataFrame:
    """The pieces of ``docs`` that the mix takes, a row for each time that a slot takes one.

    The text is that of the piece; all other columns are those of its document.
    """
    placed, targets = place_rows(docs, id_col, text_col, source_col)
    pieces = cut_pieces(docs, placed, targets, id_col, text_col, block, shard_slots)
    return pieces.select(*[F.col("text").alias(c) if c == text_col else F.col("_doc")[c].alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each of them."""
    return mix(read_table(spark, tables_dir, "documents")).drop("content")
