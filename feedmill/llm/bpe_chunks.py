"""Byte-level BPE encoding that reuses the ids of text chunks shared by documents.

Each text is cut where a rolling hash of its last bytes hits a fixed pattern,
so passages that documents share fall into equal chunks wherever they stand.
A task encodes each distinct chunk once.  A cut can fall inside a word, where
the ids of the two chunks differ from those of the whole text; every join is
therefore repaired: the text between the nearest word starts on both sides of
the cut is encoded again and replaces the ids of its two halves, after these
have been checked to agree with the ids of the chunks.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm import bytehash
from feedmill.llm.common import read_table, text_of

# Pre-tokens of the byte-level tokenizers: contractions, then letters, digits
# and other signs with at most one space before them, then white space.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes under the rolling hash, and the mean chunk length (a power of two).
WINDOW = 32
MEAN_CHUNK = 1024

# Chunk ids kept for reuse in one task, in bytes.
CACHE_BYTES = 64 << 20


def byte_letters() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 byte values."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=2)
def load_encoding(tokenizer_file: str):
    """The vocabulary of a byte-level ``tokenizers`` file as a tiktoken encoding.

    Merges must be listed in the order of their ids, as in all vocabularies of
    this kind; anything else raises ValueError.
    """
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    merged = [spec["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{tokenizer_file}: merges are not in the order of their ids")
    return tiktoken.Encoding("bytes", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)


def cut_points(data: np.ndarray) -> np.ndarray:
    """Positions where chunks end, judged by the bytes before each and never inside a character."""
    hashes = bytehash.rolling_hashes(data, WINDOW)
    cuts = np.flatnonzero((hashes & np.uint64(MEAN_CHUNK - 1)) == 0) + WINDOW
    cuts = cuts[cuts < len(data)]
    return cuts[(data[cuts] & 0xC0) != 0x80]


def chunk_bounds(data: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """Bounds of the chunks, and the first and last word start inside each.

    A space between two visible ASCII characters always starts a pre-token, so
    ids never span it.  A chunk without one could not be joined to its
    neighbour and is merged with it.
    """
    visible = (data > 32) & (data < 127)
    spaces = np.flatnonzero((data[1:-1] == 32) & visible[:-2] & visible[2:]) + 1 if len(data) > 2 else np.zeros(0, int)
    bounds = [0]
    for cut, before in zip((cuts := cut_points(data)).tolist(), np.searchsorted(spaces, cuts - 1).tolist()):
        if before and spaces[before - 1] > bounds[-1]:
            bounds.append(cut)
    while len(bounds) > 1 and not (len(spaces) and spaces[-1] > bounds[-1]):
        bounds.pop()
    bounds.append(len(data))
    if len(bounds) == 2:
        return bounds, [], []
    edges = np.array(bounds)
    firsts = spaces[np.searchsorted(spaces, edges[:-1], side="right")]
    lasts = spaces[np.searchsorted(spaces, edges[1:] - 1) - 1]
    return bounds, firsts.tolist(), lasts.tolist()


class ChunkEncoder:
    """Encodes texts chunk by chunk; equal chunks are encoded once."""

    def __init__(self, tokenizer_file: str):
        self.file = tokenizer_file
        self.encoding = load_encoding(tokenizer_file)
        self.known: dict[bytes, np.ndarray] = {}
        self.size = 0

    def plain(self, text: bytes) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text.decode("utf-8"), allowed_special="all")
        except ValueError:  # its pattern engine gives up on about a million blanks in a row
            from tokenizers import Tokenizer

            ids = Tokenizer.from_file(self.file).encode(text.decode("utf-8"), add_special_tokens=False).ids
            return np.array(ids, np.uint32)

    def chunk(self, text: bytes) -> np.ndarray:
        ids = self.known.get(text)
        if ids is None:
            ids = self.plain(text)
            if self.size > CACHE_BYTES:
                self.known, self.size = {}, 0
            self.known[text] = ids
            self.size += len(text) + ids.nbytes + 200
        return ids

    def encode(self, data: np.ndarray) -> np.ndarray:
        text = data.tobytes()
        bounds, firsts, lasts = chunk_bounds(data)
        if len(bounds) == 2:
            return self.chunk(text)
        parts, head = [], 0
        ids = self.chunk(text[: bounds[1]])
        for i in range(1, len(bounds) - 1):
            cut = bounds[i]
            following = self.chunk(text[cut : bounds[i + 1]])
            tail, next_head = self.plain(text[lasts[i - 1] : cut]), self.plain(text[cut : firsts[i]])
            if not (np.array_equal(ids[len(ids) - len(tail) :], tail) and np.array_equal(following[: len(next_head)], next_head)):
                return self.plain(text)
            parts += [ids[head : len(ids) - len(tail)], self.plain(text[lasts[i - 1] : firsts[i]])]
            ids, head = following, len(next_head)
        return np.concatenate([*parts, ids[head:]])

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode_bytes(ids.tolist()).decode("utf-8", errors="replace")


def encode_and_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every text and the text decoded from them.

    Returns one row per input row: the id column, ``ids`` (little-endian
    unsigned 32-bit integers) and ``decoded``.  A NULL or empty text has no
    ids and decodes to the empty text; repeated rows each give a row; other
    columns are not read.  Texts of any length are encoded whole.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))

    def run(batches):
        encoder = ChunkEncoder(tokenizer_file)
        for batch in batches:
            for part in pa.Table.from_batches([batch]).to_batches(max_chunksize=500):
                ids = [encoder.encode(data) for data in bytehash.text_views(part.column(1))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()), pa.array(map(encoder.decode, ids), pa.string())],
                    names=[id_col, "ids", "decoded"],
                )

    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, ids binary, decoded string")


def encoded_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every document, after checking that they decode to its text.

    Returns doc_id, n_tokens, ids and whole (whether decoding gave the text
    back; it does but for texts that are not valid Unicode).
    """
    out = encode_and_decode(docs.withColumn("_row", F.struct("doc_id", F.xxhash64(text_of("text")).alias("hash"))), tokenizer_file, "_row")
    return out.select("_row.doc_id", F.expr("cast(length(ids) div 4 as bigint)").alias("n_tokens"), "ids", (F.xxhash64("decoded") == F.col("_row.hash")).alias("whole"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    out = encode_and_decode(read_table(spark, tables_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return out.select(
        "doc_id",
        F.expr("cast(length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
