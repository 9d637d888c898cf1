"""The corpus pipeline on made-up documents: who survives each stage."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from feedmill.llm.common import run_dir, saved
from tests.llm.rows import words

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def landed() -> tuple[list[tuple], list[tuple]]:
    """Good prose, pages that shout, copies of all kinds, and odd rows; every third document is labelled."""
    docs, labels = [], []
    for i in range(1, 161):
        good = i % 4 > 0
        docs.append((i, words(80, i) if good else words(80, i).upper().replace(" ", "!! "), "en", ("a", "b", None)[i % 3], 400))
        if i % 3 == 0 or i % 4 == 0:
            labels.append((i, int(good), 0))
    text = dict((d[0], d[1]) for d in docs)
    near = text[2].split(" ")
    near[40] = "changed"
    docs += [(201, f" {text[1]}\n\n", "en", "a", 400), (202, " ".join(near), None, "b", None), (203, words(3000, 203), "en", "a", 20000)]
    docs += [(204, words(3000, 203), "en", "b", 20000)] * 2 + [(205, None, None, None, None), (206, "", "en", "a", 0)]
    return docs, labels


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory) -> str:
    folder, (docs, labels) = str(tmp_path_factory.mktemp("corpus")), landed()
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_documents_that_survive_each_stage(spark, tables_dir):
    folder, docs, kept = run_dir(spark, "test-pipeline"), spark.read.parquet(f"{tables_dir}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"{folder}/{name.replace(' ', '-')}")
        kept[name] = docs.collect()
        assert name == "encoding" or docs.columns == columns
    # Texts without a word (205 and 206) are neither good nor bad; of those left, one survives as a copy of the other.
    assert sum(r.doc_id in (205, 206) for r in kept["exact copies"]) <= 1
    ids = {name: sorted(r.doc_id for r in rows if r.doc_id not in (205, 206)) for name, rows in kept.items()}
    good = [i for i in range(1, 161) if i % 4 > 0]
    assert ids["quality"] == good + [201, 202, 203, 204, 204]
    # The longer copy of 1 stays, and one row of the long document.
    assert ids["exact copies"] == [i for i in good if i != 1] + [201, 202, 203]
    near = set(ids["near copies"])
    assert len(near & {2, 202}) == 1 and near | {2, 202} == set(ids["exact copies"])
    # The mix takes pieces of these documents, each a stretch of its text.
    texts = {r.doc_id: " ".join(r.text.split()) for r in kept["near copies"] if r.text}
    assert kept["mixing"] and all(" ".join(r.text.split()) in texts.get(r.doc_id, "") for r in kept["mixing"])
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    decoded = sorted(tokenizer.decode([int.from_bytes(r["ids"][k : k + 4], "little") for k in range(0, len(r["ids"]), 4)]) for r in kept["encoding"])
    assert decoded == sorted(r.text for r in kept["mixing"]) and all(r.whole for r in kept["encoding"])


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
