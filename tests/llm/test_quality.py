"""Quality classifier, line rules and language identification."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from feedmill.llm import cotraining, language_gru, line_rules
from feedmill.llm.common import run_dir
from tests.llm.rows import documents, odd_texts, words


def test_figures_of_texts(spark):
    texts = dict(odd_texts() + [(20, "a b c d e f g h i " * 3 + "\n#*\n#*\n x | y")])
    rows = line_rules.judge(documents(spark, list(texts.items()))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(found[k : k + 8]) for k in range(len(found) - 7)]
        seen, covered = Counter(windows), set()
        for k, w in enumerate(windows):
            if seen[w] > 1:
                covered.update(range(k, k + 8))
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(found) < 20 or 100 * len(covered) > 30 * len(found)) and not (r.base_failed and r.kept)


def test_documents_of_common_lines_are_rejected(spark):
    # Made-up pages of one host: all carry a long notice, one has nothing else.
    notice = words(60, 1)
    texts = [(3 * i, f"{words(50, 100 + i)}\n{notice.upper()}") for i in range(1, 30)] + [(300, notice), (301, notice)]
    kept = {r.doc_id: r.kept for r in line_rules.judge(documents(spark, texts)).collect()}
    assert not kept.pop(300) and all(kept.values())  # 301 belongs to another host


def test_lines_of_a_small_share_of_documents_are_furniture(spark):
    # Made-up pages of one host: a notice stands in 12 of 400.
    texts = [(3 * i, words(30, i) + (f"\n{words(10, 999)}" if i < 12 else "")) for i in range(400)]
    rows = line_rules.judge(documents(spark, texts)).collect()
    assert len(rows) == 400 and all(r.words_left == 30 for r in rows)


def test_furniture_is_taken_out_of_the_text(spark):
    # Made-up pages of one host: a notice stands between two paragraphs, in one page in capitals.
    notice = words(10, 999)
    texts = [(3 * i, f"{words(30, i)}\n\n{notice if i else notice.upper()}\n {words(9, 100 + i)}\n") for i in range(20)] + [(300, None), (303, "a\n")]
    left = {r.doc_id: r.text_left for r in line_rules.judge(documents(spark, texts)).collect()}
    assert left == {3 * i: f"{words(30, i)}\n\n {words(9, 100 + i)}\n" for i in range(20)} | {300: None, 303: "a\n"}


def shouting(spark, count: int, stray: int = 0):
    """Made-up documents: three in four are good prose from "a", the others shout and come from "b"; ``stray`` in 20 have the wrong source."""
    rows = []
    for i in range(count):
        good = i % 4 > 0
        rows.append((i, words(60, i) if good else words(60, i).upper().replace(" ", "!! "), "a" if good != (i % 20 < stray) else "b", "en", 300))
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, n_chars int")


def test_classifier_separates_held_out_documents(spark):
    docs = shouting(spark, 400, stray=1)
    odd = documents(spark, [(900, None), (901, ""), (901, "")]).select(docs.columns)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(400) if i % 8 < 5], "doc_id bigint, quality int, toxic int")
    seen = cotraining.see_documents(docs.union(odd), run_dir(spark, "test-quality"))
    rows = cotraining.score(seen, cotraining.learn(seen, labels)).collect()
    assert len(rows) == 403 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.kept == (r.doc_id % 4 > 0) for r in rows if r.doc_id < 400)
    kept = cotraining.keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 300


def test_without_labels_all_documents_stay(spark):
    seen = cotraining.see_documents(documents(spark, odd_texts()), run_dir(spark, "test-unlabelled"))
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert all(r.kept for r in cotraining.score(seen, cotraining.learn(seen, labels)).collect())
    none = cotraining.see_documents(documents(spark, []), run_dir(spark, "test-none"))
    assert cotraining.learn(none, labels) is None and cotraining.score(none, None).count() == 0


def test_gradients_agree_with_differences():
    steps, labels = np.random.default_rng(0).integers(0, 256, (6, 5)), np.array([0, 1, 1, 0, 1])
    weights = language_gru.new_weights(2, np.random.default_rng(1))
    _, grads = language_gru.gradients(weights, steps, labels)
    for name, grad in grads.items():
        at, step = np.unravel_index(np.abs(grad).argmax(), grad.shape), 1e-2
        losses = []
        for sign in (1, -1):
            moved = {k: v.copy() for k, v in weights.items()}
            moved[name][at] += sign * step
            losses.append(language_gru.gradients(moved, steps, labels)[0])
        assert abs((losses[0] - losses[1]) / (2 * step) - grad[at]) < 0.02 * abs(grad[at]) + 1e-4


def test_languages_of_new_texts(spark):
    # Two invented languages with different letters.
    other = lambda n, seed: words(n, seed).translate(str.maketrans("abcdefghij", "éklmnopqrä"))
    texts = [words(40, i) if i % 2 else other(40, i) for i in range(60)]
    network = language_gru.train([t.encode() for t in texts[:40]], ["x" if i % 2 else "y" for i in range(40)])
    rows = language_gru.predict(documents(spark, [*enumerate(texts), (100, None), (101, ""), (102, "12 .;"), (103, words(3000, 5))]), network).collect()
    found = {r.doc_id: r.lang_pred for r in rows}
    assert all(found[i] == ("x" if i % 2 else "y") for i in range(60)) and found[103] == "x"
    assert [found[i] for i in (100, 101, 102)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in rows)
