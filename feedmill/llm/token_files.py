"""Training shards of token ids: Arrow stream files of equal-length sequences.

Every shard holds the ids of a range of documents, in ascending id order, as
one run of tokens cut into sequences of a fixed length.  A sequence is one
fixed-size-list value and so is its mask (1 for a token, 0 for padding in the
last sequence).  All record batches but the last have the same number of
sequences, so a reader that maps the file finds sequence k by arithmetic and
uses its ids in place, without copying or decoding.  A second stream file
beside it lists the documents with their place in the shard.

Tasks name files after their attempt and report them; only files reported by
successful tasks enter the manifest, so a lost executor or a second attempt
leaves no wrong shard.
"""

from __future__ import annotations

import functools
import os
import re
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill.llm.bpe_chunks import byte_letters
from feedmill.llm.common import read_table, run_dir, saved, text_of

SEQUENCE = 2048
BATCH_SEQUENCES = 64
END_ID = 1
KNOWN_PIECES = 800_000

MANIFEST = "shard int, uri string, docs bigint, tokens bigint"


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, each distinct piece between blanks once.

    For vocabularies with word ends, lower case and no white space: no id spans
    two words, so the ids of a text are those of its pieces in turn.  The ids of
    pieces seen before stay in memory, at most ``KNOWN_PIECES`` of them.  New
    pieces are merged by tiktoken, with a zero byte in the place of the word
    end.  Texts with other than common western letters and signs go through the
    ``tokenizers`` library whole.
    """

    # Splits lower-case text into words as the vocabulary's own pattern does.
    WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
    # Characters whose composed and lower-case forms need no library.
    PLAIN = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ]*")

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        letters = byte_letters()
        ranks = {}
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            stem = token.removesuffix("</w>")
            if all(c in letters for c in stem):
                ranks[bytes(letters[c] for c in stem) + b"\0" * (stem != token)] = i
        for token in self.tokenizer.get_added_tokens_decoder().values():
            ranks.pop(token.content.encode(), None)
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.border = ranks[b"\1\0"]
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces, all in one call."""
        marked = self.WORDS.sub("\\g<0>\0", " ".join(pieces)).replace(" ", "\1\0")
        ids = self.merges.encode_to_numpy(marked, disallowed_special=())
        borders = np.flatnonzero(ids == self.border).tolist()
        packed, size, begin = ids.astype(self.kind).tobytes(), np.dtype(self.kind).itemsize, 0
        for piece, end in zip(pieces, [*borders, len(ids)]):
            self.known[piece] = packed[begin * size : end * size]
            begin = end + 1

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        plain = [self.PLAIN.fullmatch(text) and "<|" not in text for text in texts]
        split = [text.lower().replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") if ok else [] for text, ok in zip(texts, plain)]
        if new := set().union(*split).difference(self.known):
            self.learn(list(new))
        return [
            b"".join(map(self.known.__getitem__, pieces)) if ok
            else np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()
            for text, ok, pieces in zip(texts, plain, split)
        ]


@functools.lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def _store(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


class _SequenceWriter:
    """Cuts a run of ids into sequences and streams them to a file."""

    def __init__(self, out, kind: str, length: int):
        self.length, self.kind, self.rest = length, kind, []
        self.waiting = 0
        self.ids = pa.list_(pa.from_numpy_dtype(np.dtype(kind)), length)
        self.mask = pa.list_(pa.bool_(), length)
        self.writer = pa.ipc.new_stream(out, pa.schema([("ids", self.ids), ("mask", self.mask)]))

    def add(self, ids: bytes) -> None:
        self.rest.append(ids)
        self.waiting += len(ids)
        full = self.length * BATCH_SEQUENCES * np.dtype(self.kind).itemsize
        if self.waiting >= full:
            run = b"".join(self.rest)
            cut = len(run) // full * full
            for at in range(0, cut, full):
                self._write(np.frombuffer(run[at : at + full], self.kind))
            self.rest, self.waiting = [run[cut:]], len(run) - cut

    def _write(self, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // self.length) * self.length, self.kind)
        padded[: len(ids)] = ids
        mask = pa.array(np.arange(len(padded)) < len(ids))
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(padded), type=self.ids), pa.FixedSizeListArray.from_arrays(mask, type=self.mask)]
        self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=pa.schema([("ids", self.ids), ("mask", self.mask)])))

    def close(self) -> None:
        if self.waiting:
            self._write(np.frombuffer(b"".join(self.rest), self.kind))
        self.writer.close()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
    end_id: int = END_ID, length: int = SEQUENCE,
) -> DataFrame:
    """Encode every text, append ``end_id`` and write the shards; returns their manifest.

    Shard n holds smaller document ids than shard n + 1.  A NULL or empty text
    is its end id alone; documents with a NULL id come first; repeated rows are
    written as often as they occur.  An empty table gives an empty manifest.
    """
    ordered = (
        docs.select(F.col(id_col), text_of(text_col).alias("_text"))
        .repartitionByRange(F.col(id_col))
        .sortWithinPartitions(F.col(id_col), F.xxhash64("_text"))
    )

    def run(batches):
        from pyspark import TaskContext

        encoder, shard = word_encoder(tokenizer_file), TaskContext.get().partitionId()
        end, size = np.array([end_id], encoder.kind).tobytes(), np.dtype(encoder.kind).itemsize
        store, root = _store(folder)
        name, place, count, writer = f"{root}/shard-{shard:06d}-{uuid.uuid4().hex[:12]}", 0, 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                store.create_dir(root, recursive=True)
                files = [store.open_output_stream(f"{name}{end}") for end in (".arrows", ".docs.arrows")]
                writer = _SequenceWriter(files[0], encoder.kind, length)
                listed = pa.schema([("id", batch.schema.field(0).type), ("start", pa.int64()), ("tokens", pa.int64())])
                listing = pa.ipc.new_stream(files[1], listed)
            sizes = []
            for at in range(0, batch.num_rows, 500):
                for ids in encoder.encode(batch.column(1).slice(at, 500).to_pylist()):
                    writer.add(ids + end)
                    sizes.append(len(ids) // size + 1)
            ends = place + np.cumsum(sizes)
            listing.write_batch(pa.RecordBatch.from_arrays([batch.column(0), pa.array(ends - sizes), pa.array(sizes, pa.int64())], schema=listed))
            place, count = int(ends[-1]), count + len(sizes)
        if writer is not None:
            writer.close()
            listing.close()
            for file in files:
                file.close()
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "uri": name.removeprefix(root), "docs": count, "tokens": place}],
                schema=pa.schema([("shard", pa.int32()), ("uri", pa.string()), ("docs", pa.int64()), ("tokens", pa.int64())]),
            )

    return saved(ordered.mapInArrow(run, MANIFEST), f"{folder}/manifest")


class Sequences:
    """The sequences of one shard by number, from a file that is open for reading.

    Every full batch takes the same number of bytes, so the place of a sequence is worked
    out and nothing before it is read.  From a mapped file (``pyarrow.memory_map``) the
    ids and the mask are views of the file, not copies.
    """

    def __init__(self, file: pa.NativeFile):
        self.file = file
        file.seek(0, os.SEEK_END)
        self.end = file.tell() - 8  # the mark that ends a stream
        file.seek(0)
        stream = pa.ipc.open_stream(file)
        self.schema, self.begin = stream.schema, file.tell()
        self.batch = stream.read_next_batch().num_rows
        self.size = file.tell() - self.begin

    def __getitem__(self, k: int) -> tuple[pa.Array, pa.Array]:
        """Ids and mask of sequence ``k``; IndexError if the shard has no such sequence."""
        number, row = divmod(k, self.batch)
        place = self.begin + number * self.size
        if k < 0 or place >= self.end:
            raise IndexError(k)
        self.file.seek(place)
        batch = pa.ipc.read_record_batch(pa.ipc.read_message(self.file), self.schema)
        if row >= batch.num_rows:
            raise IndexError(k)
        ids, mask = (column.slice(row, 1).flatten() for column in batch.columns)
        return ids, mask


def read_token_files(manifest: DataFrame, folder: str, id_type: str = "bigint") -> DataFrame:
    """Every document of the shards: ``id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    # The manifest has one row per shard.
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = manifest.withColumn("before", before).repartition(max(1, manifest.count()))

    def run(batches):
        store, root = _store(folder)
        for batch in batches:
            for shard in batch.to_pylist():
                with store.open_input_file(f"{root}{shard['uri']}.docs.arrows") as docs, store.open_input_file(f"{root}{shard['uri']}.arrows") as file:
                    sequences, run, at = pa.ipc.open_stream(file), np.zeros(0, np.uint32), 0
                    for listed in pa.ipc.open_stream(docs):
                        for part in pa.Table.from_batches([listed]).to_batches(max_chunksize=500):
                            starts, sizes = part.column(1).to_numpy(), part.column(2).to_numpy()
                            held = [run[int(starts[0]) - at :]]
                            at, have = int(starts[0]), len(held[0])
                            while have < starts[-1] + sizes[-1] - at:
                                block = sequences.read_next_batch()
                                ids, mask = block.column(0).flatten().to_numpy(), block.column(1).flatten().to_numpy(zero_copy_only=False)
                                held.append(ids[mask] if not mask[-1] else ids)
                                have += len(held[-1])
                            run = np.concatenate(held)
                            out = [run[a : a + n].astype("<u4").tobytes() for a, n in zip((starts - at).tolist(), sizes.tolist())]
                            yield pa.RecordBatch.from_arrays(
                                [part.column(0), pa.array(starts + shard["before"]), pa.array(sizes), pa.array(out, pa.binary())],
                                names=["id", "start", "n_tokens", "ids"],
                            )

    return shards.mapInArrow(run, f"id {id_type}, start bigint, n_tokens bigint, ids binary")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards, then read each document's ids back from the files."""
    folder = run_dir(spark, "token-files")
    manifest = write_token_files(read_table(spark, tables_dir, "documents"), folder, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    back = read_token_files(manifest, folder)
    return back.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
