"""The whole pipeline on a few documents made up for the test, with missing and repeated ids, and without any."""

from __future__ import annotations

import base64
import random

import pytest

import corpus_pipeline
from assetlens.llm import tokenizer


def prose(seed: int, words: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ta", "ri", "no", "el", "ku", "s"]) for _ in range(draw.randint(2, 5))) for _ in range(words))


@pytest.fixture
def write(spark, tmp_path):
    def tables(docs, labels, items):
        for name, rows, schema in (
            ("documents", docs, "doc_id bigint, text string, kept_root string"), ("labels", labels, "doc_id bigint, quality int, toxic int"), ("benchmark", items, "item_id string, text string")
        ):
            spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return tables


def test_pipeline_keeps_one_clean_document_of_each_kind(spark, write):
    import tiktoken

    labelled = [(1000 + i, prose(5000 + i, 60) + (" dolt you fool" if i % 6 == 0 else ""), "k") for i in range(600)]
    near = prose(1).replace(prose(1).split(" ")[60], "edit", 1)
    passage = " ".join(prose(3).split(" ")[20:50])
    docs = [
        (1, prose(1), "k"), (2, prose(1).replace(" ", "  "), None), (None, near, "k"), (None, prose(2), "k"), (None, prose(2), "k"), (4, prose(4), "k"), (4, prose(5), "k"),
        (None, prose(3), "k"), (6, None, "k"), (7, "", "k"), (8, "dolt you fool " + prose(8, 40), "k"),
    ]
    labels = [(i, 1, int("dolt" in text)) for i, text, _ in labelled]
    got = corpus_pipeline.run(spark, write(labelled + docs, labels, [("a", passage), (None, None)])).collect()
    vocabulary = tokenizer.read_vocabulary()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    count = tiktoken.Encoding("own", pat_str=tokenizer.PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    expected = [(1, prose(1)), (None, prose(2)), (4, prose(4)), (4, prose(5)), (6, "")] + [(i, text) for i, text, _ in labelled if "dolt" not in text]
    assert sorted(map(str, ((r.doc_id, r.n_tokens) for r in got))) == sorted(str((i, len(count(text)))) for i, text in expected)


def test_pipeline_without_documents(spark, write):
    assert corpus_pipeline.run(spark, write([], [], [])).count() == 0
