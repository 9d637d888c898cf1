"""WARC archives read back, and mixes of sources."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import defaultdict

import pytest

from feedmill.llm import source_mix, warc_revisits
from feedmill.llm.common import WORD, run_dir
from tests.llm.rows import documents, odd_texts, words

DATE = "2025-01-01T00:00:00Z"


@pytest.mark.parametrize("least", [0, 10])
def test_archives_give_every_page_back(spark, least):
    # Made-up pages; some payloads look like archive records themselves.
    html = ["<p>a</p>" * 9, None, "", "x\r\n\r\nWARC/1.1\r\n\r\ny", "<p>a</p>" * 9, "é" * 50, "x", "x", "<p>a</p>" * 9]
    pages = spark.createDataFrame([(9 - i, f"http://a/{i}\r\nX: y" if i else None, h, 1) for i, h in enumerate(html)], "page_id bigint, url string, html string, digest int")
    folder = f"{run_dir(spark, 'test-warc')}/archives"
    warc_revisits.write_archives(pages, folder, DATE, least)
    rows = {r.page_id: r for r in warc_revisits.read_archives(spark, folder).collect()}
    assert len(rows) == len(html)
    groups = defaultdict(list)
    for i, h in enumerate(html):
        groups[(h or "").encode()].append(9 - i)
    for payload, ids in groups.items():
        for page in ids:
            again = len(payload) >= least and page != min(ids)
            r = rows[page]
            assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
            assert (r.record_type, r.refers_to) == (("revisit", min(ids)) if again else ("response", None))
            assert r.payload is None if again else bytes(r.payload) == payload


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 90)], "source string, size bigint")
    found = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    # Weights 5, 2, 1 and 5: a stops at 30 and the last source at 270; b and c share the rest 2 to 1.
    assert found == {"a": 30, None: 270, "b": pytest.approx(1200), "c": pytest.approx(600)}


def test_mix_comes_near_its_targets(spark):
    texts = odd_texts() + [(i, words(50 + i, i)) for i in range(100, 400)]
    docs = documents(spark, texts)
    rows = source_mix.mix(docs).collect()
    assert len(rows) == len(texts) and sorted(rows) == sorted(source_mix.mix(docs.repartition(3)).collect())
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert len(target) == 3 and all(abs(taken[s] - target[s]) < 0.02 * target[s] for s in target)


def test_mixed_rows_keep_their_columns(spark):
    docs = documents(spark, odd_texts())
    assert source_mix.mixed_documents(docs).columns == docs.columns
    assert source_mix.mix(documents(spark, [])).count() == 0


def test_blocks_hold_the_words_that_are_taken(spark):
    texts = odd_texts() + [(i, words(50 + i, i)) for i in range(100, 200)]
    docs = documents(spark, texts)
    blocks = source_mix.mixed_blocks(docs, shard_slots=100).collect()
    assert len({(b.shard, b.slot) for b in blocks}) == len(blocks) and {b.slot for b in blocks} <= set(range(100))
    held, taken, known = defaultdict(int), defaultdict(int), defaultdict(set)
    for i, t in texts:
        known[("a", "b", None)[i % 3]].update(re.findall(WORD, t or ""))
    for b in blocks:
        found = re.findall(WORD, b.text)
        assert 0 < len(found) <= 64 and set(found) <= known[b.source]
        held[b.source] += len(found)
    for r in source_mix.mix(docs, shard_slots=100).collect():
        taken[("a", "b", None)[r.doc_id % 3]] += r.taken
    assert held == taken


def test_a_long_document_is_taken_in_part(spark):
    # The last source is one document, of which its target takes 0.4.
    long = words(20_000, 1).replace(" ", " \n")
    docs = documents(spark, [(2, long)] + [(i, words(60, i)) for i in range(3, 153) if i % 3 < 2])
    pieces = [r.text for r in source_mix.mixed_documents(docs).where("source is null").collect()]
    assert all(p in long for p in pieces) and abs(sum(len(p.split()) for p in pieces) - 8_000) < 200
