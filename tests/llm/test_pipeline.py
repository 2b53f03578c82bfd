"""The corpus pipeline and its stages over small tables.  All texts, insults included, are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from postpulse.llm import toxicity
from postpulse.llm.storage import discard, settled, stored

DOCS = "doc_id long, text string, score string, predicted string, removed_lines string, earlier_ids string"
OWN = ("mine", "own", "kept", "here")


def _prose(seed: int, sentences: int = 8) -> str:
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(3, 8)))
    return " ".join(" ".join(word() for _ in range(9)) + "." for _ in range(sentences))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """300 labelled documents, a third of them abusive, and a few with copies and a benchmark item."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {k: _prose(k) for k in range(300)}
    for k in range(0, 300, 3):
        texts[k] += " You are a grobnak and a filthy vlorpish, you grobnak."
    question = " ".join(_prose(9000, 2).replace(".", "").split())
    texts |= {1000: _prose(1000), 1001: _prose(1001) + " " + _prose(1000), 1002: _prose(1002) + " " + question + " " + _prose(1003),
              1004: _prose(1), 1005: _prose(2), 1006: "", 1007: None, 1008: "two words"}
    rows = [(k, text, *OWN) for k, text in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", question), ("short", "two words")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_every_stage_does_its_part_and_keeps_own_columns(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = dict(texts)
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:4], (set(range(0, 300, 3)), set(), {1005, 1006, 1007}, {1002})):
        docs = stored(stage(spark, docs, folder), "stage")
        left = {k: text for k, text in left.items() if k not in gone}
        if name == "line dedup":
            left |= {1001: _prose(1001), 1004: "", 1005: ""}
        rows = docs.collect()
        assert {r.doc_id: r.text for r in rows} == left, name
        assert docs.columns == [field.split()[0] for field in DOCS.split(", ")]
        assert {tuple(r)[2:] for r in rows} == {OWN}


def test_run_leaves_the_tokens_of_the_clean_texts(spark, corpus):
    folder, texts = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r.doc_id: tokenizer.decode(list(np.frombuffer(r.token_ids, "<u4"))) for r in corpus_pipeline.run(spark, folder).collect()}
    clean = {k: text for k, text in texts.items() if (k >= 300 or k % 3) and k not in (1002, 1005, 1006, 1007)}
    assert got == clean | {1001: _prose(1001), 1004: ""}


def test_no_documents(spark, corpus):
    folder, _ = corpus
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, none, folder).count() == 0
    assert none.where(toxicity.toxicity(none.text, toxicity.fit([])) < 1).count() == 0


def test_tables_stored_on_the_way_are_deleted(spark):
    inner = []

    def build():
        inner.append(stored(spark.range(5), "inner"))
        return inner[0].where("id > 2")

    table = settled(build, "outer")
    assert table.count() == 2
    assert not os.path.exists(inner[0].stored_at.removeprefix("file:"))
    discard(table)
