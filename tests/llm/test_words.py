"""Periodic runs, benchmark passages and source divergence, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedmill.llm import benchmark_leaks, periodic_runs, source_divergence
from feedmill.llm.words import LETTERS_AND_DIGITS, PLAIN as PLAIN_WORDS, find_words, pieces
from tests.llm.rows import documents, odd_texts, words

PLAIN = re.compile(r"[^\x20\x09-\x0D]+")
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_pieces_and_words():
    texts = ["one two\n", "\n", " THREE, \x00four\n", "x" * 99 + "\n", "five\n"]
    batch = pa.RecordBatch.from_pydict({"n": range(6), "text": ["left out\n", *texts]}).slice(1)
    cut = list(pieces([batch], "text", 20))
    assert [p.column("n").to_pylist() for p in cut] == [[1, 2], [3], [4], [5]]
    for letters, pattern, read in ((PLAIN_WORDS, PLAIN, str), (LETTERS_AND_DIGITS, TERMS, lower)):
        found = find_words(batch.column("text"), letters)
        spelled = [w.decode() for w in found.known.take(pa.array(found.codes)).to_pylist()]
        assert spelled == [w for t in texts for w in pattern.findall(read(t))]
        assert np.diff(found.rows, prepend=0).tolist() == [len(pattern.findall(read(t))) for t in texts]


# Periodic runs ----------------------------------------------------------------


def expected_runs(text: list, min_words: int = 24, min_periods: int = 3) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(text) // 2 + 1):
        start = None
        for i in range(len(text) - q + 1):
            same = i + q < len(text) and text[i] == text[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                # Multiples of a period come later and cover the same stretch.
                if i + q - start >= max(min_words, min_periods * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted(((a, n, q) for (a, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_lyndon_words_and_runs_of_short_sequences():
    draw = random.Random(5)
    for _ in range(400):
        text = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randint(1, 30))]
        text += text[: draw.randint(1, 5)] * draw.randint(0, 6)
        longest = [next((j for j in range(i + 1, len(text)) if text[j:] < text[i:]), len(text)) - i for i in range(len(text))]
        assert periodic_runs.lyndon_lengths(text) == longest
        assert periodic_runs.find_runs(np.array(text), 4, 3) == expected_runs(text, 4, 3)


def periodic_texts() -> list[tuple[int, str | None]]:
    """Made-up texts with runs at their ends and in the middle, one inside another, and just too short ones."""
    phrase = words(9, 1)
    return odd_texts() + [
        (20, f"{words(20, 2)} {' '.join([phrase] * 3)} {words(20, 3)}"),
        (21, " ".join([phrase] * 2)),
        (22, f"a {'b ' * 23}c"), (23, f"a\n{'b  ' * 24}c"), (24, "x " * 30 + "y z " * 20),
        (25, " ".join(["p q", "r " * 30] * 4)), (26, f"{phrase} " * 3 + phrase[: phrase.index(" ")]),
    ]


def test_collapsed_runs(spark):
    texts = periodic_texts()
    rows = periodic_runs.collapse_runs(documents(spark, texts)).collect()
    want = {}
    for i, text in texts:
        found = PLAIN.findall(text or "")
        runs = expected_runs(found)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        want[i] = runs, " ".join(w for k, w in enumerate(found) if k not in gone)
    assert len(rows) == len(texts) and want[25][0] and len(want[24][0]) == 2 and not want[22][0] and want[23][0]
    assert {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in rows} == want


def test_most_periodic_run_is_reported(spark):
    texts = [(1, "x " * 30 + "y z " * 20), (2, "y z " * 20 + "x " * 25 + "v w " * 20), (3, "a b"), (4, None), (5, "a b c " * 10 + "d e f " * 10)]
    rows = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in periodic_runs.report_runs(documents(spark, texts)).collect()}
    assert rows == {1: (2, 0, 30, 1, 30000), 2: (3, 40, 25, 1, 25000), 3: (0, None, None, None, None), 4: (0, None, None, None, None), 5: (2, 0, 30, 3, 10000)}


# Benchmark passages -------------------------------------------------------------


def leaky_texts() -> tuple[list[tuple[int | None, str | None]], list[tuple[int, str | None]]]:
    """Made-up benchmark items, and documents that hold all, part, or almost none of them."""
    first, second, short = words(30, 11), words(14, 12), "Only five words in here"
    items = [(1, first), (2, second), (2, second), (30, f"{words(12, 13)} {' '.join(first.split()[5:20])}"), (4, short), (5, None), (6, " ?! "), (None, words(15, 14))]
    parts = first.split()
    docs = odd_texts() + [
        (20, f"{words(50, 15)}. {first.upper()}! {words(5, 16)}"), (21, " ".join(parts[3:12])), (22, ", ".join(parts[3:13])), (23, " ".join([*parts[:12], "and", *parts[12:24]])),
        (24, f"only FIVE words--in here, {second}; only five words"), (25, second), (25, second), (26, words(15, 14)), (27, f"{parts[-1]} {first} {first}"),
        (28, " ".join(parts[:5])), (29, " ".join(parts[5:])),
    ]
    return items, docs


def expected_leaks(items, docs, window=10):
    found = {}
    for i, text in docs:
        have, hit, which = TERMS.findall(lower(text)), set(), set()
        for item, item_text in items:
            want = TERMS.findall(lower(item_text))
            size = min(window, len(want))
            for a in range(len(want) - size + 1) if want else ():
                for b in range(len(have) - size + 1):
                    if have[b : b + size] == want[a : a + size]:
                        hit |= set(range(b, b + size))
                        which.add(item)
        found[i] = len(have), hit, sorted(str(k) for k in which if k is not None)
    return found


@pytest.mark.parametrize("block", [32 << 20, 100], ids=["one pass", "several passes"])
def test_benchmark_passages(spark, monkeypatch, block):
    monkeypatch.setattr(benchmark_leaks, "BLOCK_BYTES", block)
    items, texts = leaky_texts()
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rows = benchmark_leaks.find_leaks(documents(spark, texts), benchmark, ["doc_id", "path"]).collect()
    want = expected_leaks(items, texts)
    assert len(rows) == len(texts) and want[20][2] == ["1", "30"] and want[26][1] and not want[26][2] and not want[21][1]
    assert {r.row.doc_id: (r.n_words, {k for s in r.spans for k in range(s.start, s.end)}, r["items"]) for r in rows} == want
    longest = {r.row.doc_id: r.longest for r in rows}
    assert (longest[20], longest[22], longest[23], longest[21], longest[24]) == (30, 10, 12, 0, 14)


def test_matches_of_a_frequent_passage_are_spread_in_slices(monkeypatch):
    text = np.array(([1, 2, 3, 1, 2] * 6 + [0]) * 5)
    row = np.repeat(np.arange(5), 31)
    benchmark = benchmark_leaks.Benchmark(["a", "b"], pa.array([b""] * 12), np.array([5, 12]))
    codes = np.array([1, 2, 3, 1, 2, 3, 1, 2, 1, 2, 3, 9])
    at_once = benchmark_leaks._hits(text, row, benchmark, codes, 3)
    monkeypatch.setattr(benchmark_leaks, "MATCHES_AT_ONCE", 3)
    for whole, sliced in zip(at_once, benchmark_leaks._hits(text, row, benchmark, codes, 3)):
        assert whole.tolist() == sliced.tolist()
    assert at_once[0].max() == 6 and len(at_once[1]) == 10


def test_leaked_documents_go(spark):
    items, texts = leaky_texts()
    docs = documents(spark, texts)
    kept = benchmark_leaks.drop_leaked(docs, spark.createDataFrame(items, "item_id int, text string"))
    clean = [i for i, text in texts if not expected_leaks(items, [(i, text)])[i][1]]
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(clean)
    nothing = spark.createDataFrame([], "item_id int, text string")
    assert benchmark_leaks.drop_leaked(docs, nothing).count() == len(texts)


# Source divergence --------------------------------------------------------------


def spoken(spark, rows: int = 150):
    """Made-up documents of two languages, with NULL and empty values and one source of a third of all."""
    draw = random.Random(9)
    vocabulary = ["the", "The", "été", "über", "ab", "b2b", "one-two", "x", "文字"] + [f"w{chr(97 + k)}" for k in range(20)]
    out = []
    for i in range(rows):
        lang, source = draw.choice(["en", "fr", None, ""]), draw.choice(["hot", "hot", "a", "b", "c", None, "d", "é"])
        out.append((i, draw.choice([None, ""] + [" ".join(draw.choices(vocabulary, k=draw.randint(1, 30))) for _ in range(15)]), lang, source, 1))
    out += [(rows, "alone", "de", "only", 1), (rows + 1, None, "it", "left", 1), (rows + 2, "two", "it", "right", 1)]
    return spark.createDataFrame(out, "doc_id int, text string, lang string, source string, n int"), out


def expected_divergence(rows, min_documents, top):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        found = LETTERS.findall(lower(text))
        counts[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    out = set()
    for lang, documents_with in held.items():
        terms = [t for t, n in documents_with.items() if n >= min_documents]
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        prices = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[u] for u in terms) + 5 * len(terms)) for t in terms}
        usual, own = prices(sum(groups.values(), Counter())), {s: prices(c) for s, c in groups.items()}
        for s in own:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in terms), o.encode()) for o in own if o != s)
            above = sorted((usual[t] - own[s][t], t.encode()) for t in terms if groups[s][t] and own[s][t] > usual[t])[:top]
            out |= {(lang, s, part, item.decode(), -v, k) for part, found in (("pair", pairs), ("term", above)) for k, (v, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("block", [64, 2])
def test_source_divergence(spark, monkeypatch, block):
    monkeypatch.setattr(source_divergence, "BLOCK", block)
    monkeypatch.setattr(source_divergence, "MIN_DOCUMENTS", 8)
    monkeypatch.setattr(source_divergence, "TOP_TERMS", 5)
    docs, rows = spoken(spark)
    got = [tuple(r) for r in source_divergence.compare_sources(docs).collect()]
    want = expected_divergence(rows, 8, 5)
    assert ("it", "left", "pair", "right", 0, 1) in want and len(want) > 100
    assert len(got) == len(want) and set(got) == want


def test_prices_agree_with_exact_integers(spark):
    cases = [(0, 1, 1), (7, 19, 3), (10**12, 10**13, 10**6), (3, 10**15, 7)]
    rows = spark.createDataFrame(cases, "n bigint, size bigint, terms bigint")
    got = rows.select("n", "size", "terms", source_divergence._price("n", "size", "terms").alias("p")).collect()
    assert {(r.n, r.size, r.terms): r.p for r in got} == {c: source_divergence.price(*c) for c in cases}


def test_empty_tables(spark):
    none = documents(spark, [])
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert periodic_runs.report_runs(none).count() == 0
    assert benchmark_leaks.find_leaks(none, items, ["doc_id"]).count() == 0
    assert source_divergence.compare_sources(none).count() == 0
    blank = documents(spark, [(1, None), (2, " ")])
    assert [r.n_words for r in benchmark_leaks.find_leaks(blank, items, ["doc_id"]).collect()] == [0, 0]
    assert source_divergence.compare_sources(blank.withColumn("lang", F.lit("x"))).where("value <> 0").count() == 0
