"""Token ids against the tokenizers library, and back from files."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedmill.llm import bpe_chunks, token_files
from feedmill.llm.common import run_dir
from tests.llm.rows import documents, odd_texts, words

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_chunk_ids_equal_those_of_whole_texts(spark):
    library, texts = Tokenizer.from_file(BYTES), dict(odd_texts())
    rows = bpe_chunks.encode_and_decode(documents(spark, odd_texts()), BYTES).collect()
    assert len(rows) == len(odd_texts())
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_shared_text_is_cut_alike():
    shared = words(2000, 9).encode()
    chunks = []
    for text in (shared, words(77, 10).encode() + shared):
        bounds, _, _ = bpe_chunks.chunk_bounds(np.frombuffer(text, np.uint8))
        chunks.append({text[a:b] for a, b in zip(bounds, bounds[1:])})
    assert len(chunks[0]) > 5 and len(chunks[0] - chunks[1]) <= 2


def test_files_hold_all_documents_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BATCH_SEQUENCES", 2)
    library, folder = Tokenizer.from_file(WORDS), run_dir(spark, "test-tokens")
    manifest = token_files.write_token_files(documents(spark, odd_texts()), folder, WORDS, length=64)
    rows = sorted(token_files.read_token_files(manifest, folder).collect(), key=lambda r: r.start)
    place = 0
    for (i, text), r in zip(odd_texts(), rows, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (r.id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (i, place, len(ids), ids)
        place += len(ids)


def test_sequences_by_number(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BATCH_SEQUENCES", 3)
    for n in (1, 24, 25, 123):
        ids, path = np.arange(n, dtype="<u2"), str(tmp_path / str(n))
        with pa.OSFile(path, "wb") as out:
            writer = token_files._SequenceWriter(out, "<u2", 8)
            for one in ids:
                writer.add(one.tobytes())
            writer.close()
        before = pa.total_allocated_bytes()
        shard, count = token_files.Sequences(pa.memory_map(path)), -(-n // 8)
        for k in reversed(range(count)):
            got, mask = shard[k]
            assert len(got) == len(mask) == 8
            assert got.to_numpy(zero_copy_only=True)[: sum(mask.to_pylist())].tolist() == ids[8 * k : 8 * k + 8].tolist()
        assert pa.total_allocated_bytes() == before
        for k in (-1, count, count + 1, count + 50):
            with pytest.raises(IndexError):
                shard[k]


def test_empty_table(spark):
    none, folder = documents(spark, []), run_dir(spark, "test-no-tokens")
    assert bpe_chunks.encode_and_decode(none, BYTES).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(none, folder, WORDS), folder).count() == 0
