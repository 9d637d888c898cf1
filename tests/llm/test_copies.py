"""Repeated passages, near copies and exact copies, against brute force."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedmill.llm import components, jaccard_join, stream_dedup, suffix_arrays, suffix_repeats
from feedmill.llm.common import run_dir
from tests.llm.rows import documents, odd_texts, words

SPACE = r"[\x20\x09-\x0D]"


@pytest.mark.parametrize("letters", [1, 2, 5, 200])
def test_suffix_array_and_common_prefixes(letters):
    rng = np.random.default_rng(letters)
    for n in (1, 2, 7, 60, 900):
        text = rng.integers(0, letters, n).astype(np.uint8)
        data = text.tobytes() if n < 900 else (text[:300].tobytes() * 3)
        text = np.frombuffer(data, np.uint8)
        order = suffix_arrays.suffix_array(text, 256)
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        shared = suffix_arrays.permuted_common_prefixes(text, order)
        for a, b in zip(order, order[1:]):
            k = int(shared[b])
            assert data[a : a + k] == data[b : b + k] and data[a + k : a + k + 1] != data[b + k : b + k + 1]


def test_a_shard_sorts_little_text_at_once():
    passage, size = words(100, 1).encode(), 600
    runs = [words(20, k).encode() + passage for k in range(2, 2 + suffix_repeats.BLOCK_BYTES // size)]
    tracemalloc.start()
    found = suffix_repeats.repeated_starts(runs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Two runs may also share letters before the passage.
    assert all(f[-1] == len(r) - suffix_repeats.LENGTH and len(r) - len(passage) in f for f, r in zip(found, runs))
    assert peak < 64 << 20


def expected_rest(texts, length=suffix_repeats.LENGTH):
    data = {i: (t or "").encode() for i, t in texts}
    seen = Counter(d[k : k + length] for d in data.values() for k in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = True
        out[i] = (len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), np.frombuffer(d, np.uint8)[~gone].tobytes())
    return out


def test_repeated_passages(spark):
    texts = odd_texts()
    rows = suffix_repeats.remove_repeats(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    want = expected_rest(texts)
    assert want[9][1] > 400 and want[11][1] == 2100
    for r in rows:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id]


def test_many_different_runs_are_compared_by_digest(spark, monkeypatch):
    monkeypatch.setattr(suffix_repeats, "SORTED_TOGETHER", 1)
    want = expected_rest(odd_texts())
    for r in suffix_repeats.remove_repeats(documents(spark, odd_texts())).collect():
        assert (r.n_removed, bytes(r.kept)) == (want[r.doc_id][1], want[r.doc_id][3])


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def expected_classes(texts):
    sets = {i: shingles(t) for i, t in texts}
    links, root = defaultdict(int), {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return {i: (root[i], links[i]) for i in sets}


@pytest.mark.parametrize("block", [400, 2])
def test_similar_texts(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rows = jaccard_join.join_similar(documents(spark, odd_texts())).collect()
    assert len(rows) == len(odd_texts())
    want = expected_classes(odd_texts())
    assert want[8] == (5, 3)
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == want


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (30, 40), (7, 7)], "a int, b int")
    found = {r.node: r.root for r in components.components(links, run_dir(spark, "test-components")).collect()}
    assert found == {i: 0 for i in range(21)} | {30: 30, 40: 30}


def test_exact_copies(spark):
    texts = odd_texts()
    rows = stream_dedup.deduplicate(documents(spark, texts), run_dir(spark, "test-exact")).collect()
    assert len(rows) == len(texts)
    groups = defaultdict(list)
    for i, t in texts:
        groups[re.sub(SPACE, "", t or "")].append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(bare.encode()).hexdigest()) for bare, g in groups.items() for _, i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == want


def test_later_documents_meet_earlier_ones(spark):
    state = run_dir(spark, "test-lasting")
    stream_dedup.deduplicate(documents(spark, [(1, "a b"), (2, "c")]), state).count()
    rows = stream_dedup.deduplicate(documents(spark, [(3, "ab"), (4, "d")]), state).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == {1: (1, 2), 2: (2, 1), 3: (1, 2), 4: (4, 1)}


def test_a_repeated_call_counts_its_documents_once(spark, monkeypatch):
    state, sizes = run_dir(spark, "test-retry"), lambda rows: {r.doc_id: r.group_size for r in rows.collect()}
    assert sizes(stream_dedup.deduplicate(documents(spark, [(1, "a b"), (2, "c")]), state, delivery="monday")) == {1: 1, 2: 1}
    more = documents(spark, [(3, "ab"), (4, "c")])

    def stop(*_args):
        raise InterruptedError("made-up failure")

    for step in ("remember", "_compare_bytes"):  # before and after the stream has counted them
        with monkeypatch.context() as patch:
            patch.setattr(stream_dedup, step, stop)
            with pytest.raises(InterruptedError):
                stream_dedup.deduplicate(more, state, delivery="tuesday")
    assert sizes(stream_dedup.deduplicate(more, state, delivery="tuesday")) == {1: 2, 2: 2, 3: 2, 4: 2}


def test_one_row_of_each_group_stays(spark):
    docs = documents(spark, odd_texts())
    kept = stream_dedup.drop_copies(docs, run_dir(spark, "test-drop"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 7, 8, 9, 10, 11, 12, 13, 14, 15]
    near = jaccard_join.one_of_each_class(docs.dropDuplicates(["doc_id"]))
    assert sorted(r.doc_id for r in near.collect()) == [1, 2, 3, 4, 5, 9, 10, 11, 12, 13, 14, 15]


def test_classes_of_texts_without_an_id_of_their_own(spark):
    near = words(100, 1).split(" ")
    near[50] = "changed"
    texts = [(None, words(100, 1)), (None, words(100, 2)), (7, words(100, 3)), (7, words(100, 4)), (8, " ".join(near)), (None, None)]
    kept = jaccard_join.one_of_each_class(spark.createDataFrame(texts, "doc_id int, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter(t for t in texts if t[0] != 8)


def test_empty_table(spark):
    none = documents(spark, [])
    assert suffix_repeats.remove_repeats(none).count() == 0
    assert jaccard_join.join_similar(none).count() == 0
    assert stream_dedup.deduplicate(none, run_dir(spark, "test-none")).count() == 0
