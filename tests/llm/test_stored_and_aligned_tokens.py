"""Token files, aligned tokenizers and the filter audit against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from assetlens.llm import filter_audit, token_planes, tokenizer_alignment, word_tokenizer

SCHEMA = "doc_id bigint, text string, lang string, file int, part string, number int, first string, mask int"
LONG = "Wörter and words, " * 3000 + "x" * 3000
TEXTS = [
    (5, "plain text with  two spaces \n and lines\n\n"), (3, None), (1, ""), (2, " "), (4, " leads\t x\n \ty  "), (None, "no id"), (None, "no id"), (7, LONG), (8, LONG),
    (9, "日本語🎉 <|endoftext|> <s> don't I'LL 1234"), (10, "holds ▁ itself"), (11, "a  b  c\x1c d"), (12, "same id"), (12, "other text"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, None if i == 4 else "en", 0, "p", 1, "f", 2) for i, text in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def definition():
    return word_tokenizer.vocabulary_file(word_tokenizer.VOCABULARY)


@pytest.fixture(scope="module")
def library(definition):
    from tokenizers import Tokenizer

    found = Tokenizer.from_str(definition.decode())
    found.encode_special_tokens = True
    return lambda text: found.encode(text or "", add_special_tokens=False).ids


def test_words_encode_like_whole_texts(definition, library):
    texts = [text for _, text in TEXTS] + [f"{a}{b}{c} w {a}{c}" for a in ("", "x", "\n") for b in (" ", "  ", "\n ", " \t") for c in ("y", "\n", "é1", "")]
    assert [ids.tolist() for ids in word_tokenizer.WordTokenizer(definition).encode(texts)] == [library(text) for text in texts]
    tokens = word_tokenizer.token_bytes(definition)
    assert all(b"".join(tokens[i] for i in library(text)) == (text or "").encode() for text in texts)


def test_early_words_stay_known(definition, library, monkeypatch):
    monkeypatch.setattr(word_tokenizer, "_REMEMBERED", 6)
    tokenizer = word_tokenizer.shared_tokenizer(definition)
    texts = ["one two three four", "five six seven eight nine", "two ten nine", "four one eleven"]
    for text in texts * 2:
        assert [ids.tolist() for ids in tokenizer.encode([text])] == [library(text)]
    assert list(tokenizer.words)[:3] == [("one",), "two", "three"] and len(tokenizer.words) < 12
    assert word_tokenizer.shared_tokenizer(bytes(bytearray(definition))) is tokenizer


@pytest.mark.parametrize("block", [7, token_planes.BLOCK])  # documents that cross blocks, and all in one
def test_token_files_return_what_was_written(docs, definition, library, block):
    few = docs.filter("length(text) < 100 or text is null") if block == 7 else docs
    files = token_planes.write_token_files(few, definition, block=block)
    got = token_planes.read_documents(files).collect()
    assert sorted(str((r.doc_id, np.frombuffer(r.ids, np.uint32).tolist())) for r in got) == sorted(
        str((i, [*library(text), 0])) for i, text in TEXTS if block > 7 or len(text or "") < 100)
    at = 0
    for row in sorted(got, key=lambda r: r.start):
        assert row.start == at
        at += len(row.ids) // 4
    ids = [r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    index = sorted((r.first, r.n) for r in files.index.collect())
    assert [first for first, _ in index] == np.cumsum([0, *(n for _, n in index)])[:-1].tolist() and sum(n for _, n in index) == at


def test_planes_hold_any_id():
    ids = np.array([0, 1, 255, 256, 50256, 2**24, 2**32 - 1], np.uint32)
    assert token_planes.from_planes(token_planes.to_planes(ids)).tolist() == ids.tolist()


def pointer_walk(ends_a, ends_b):
    a = b = 0
    while a < len(ends_a):
        yield a, b, ends_a[a] == ends_b[b]
        a, b = a + (ends_a[a] <= ends_b[b]), b + (ends_b[b] <= ends_a[a])


@pytest.mark.parametrize("lane", [5, 10_000])
def test_lanes_link_like_one_walk(lane):
    draw = np.random.default_rng(5)
    texts = [10, 4000, 1, 900]
    cuts = np.cumsum(texts)
    ends = [np.union1d(cuts, draw.choice(np.arange(1, cuts[-1]), 1500, replace=False)) for _ in range(2)]
    begin = np.searchsorted(ends[0], np.append(0, cuts[:-1]), side="right")
    links = tokenizer_alignment.align(*ends, begin, lane)
    expected = list(pointer_walk(*(e.tolist() for e in ends)))
    assert sorted(zip(links.a.tolist(), links.b.tolist(), strict=True)) == [(a, b) for a, b, _ in expected]
    assert list(zip(links.cut_a.tolist(), links.cut_b.tolist(), strict=True)) == [(a, b) for a, b, cut in expected if cut]


@pytest.mark.parametrize("numbered", [1, tokenizer_alignment.NUMBERED])  # the small one numbers the pairs of each batch anew
def test_compared_tokenizers(docs, definition, library, monkeypatch, numbered):
    from sentencepiece import SentencePieceProcessor

    monkeypatch.setattr(tokenizer_alignment, "NUMBERED", numbered)
    model = word_tokenizer.vocabulary_file(tokenizer_alignment.PIECES)
    pieces, tokens = SentencePieceProcessor(model_proto=model), word_tokenizer.token_bytes(definition)

    def piece_bytes(i):
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    aligned, held = [], Counter()
    for doc_id, text in TEXTS:
        a, b = (library(" " + text), pieces.encode(text)) if text else ([], [])
        if any(b"".join(side) != (" " + (text or "")).encode() for side in ([tokens[i] for i in a], [piece_bytes(i) for i in b])):
            a, b = [], []
        walk = list(pointer_walk(np.cumsum([len(tokens[i]) for i in a]).tolist(), np.cumsum([len(piece_bytes(i)) for i in b]).tolist()))
        links, groups, at_a, at_b = [(a[i], b[j]) for i, j, _ in walk], [], 0, 0
        for i, j, cut in walk:
            if cut:
                groups.append(",".join(map(str, a[at_a : i + 1])) + "|" + ",".join(map(str, b[at_b : j + 1])))
                at_a, at_b = i + 1, j + 1
        held.update(set(links))
        aligned.append((doc_id, len(a), len(b), groups, links))
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    expected = [
        (i, n_a, n_b, len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
         sum(held[pair] == most[pair[0]] for pair in links), sum(held[pair] for pair in links))
        for i, n_a, n_b, groups, links in aligned
    ]
    assert sum(row[1] == 0 for row in expected) == 3  # missing, empty, and the text with the piece model's own mark for a space
    got = tokenizer_alignment.compare_tokenizers(docs, definition, model).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_filters_in_every_order(spark):
    words = " ".join(f"w{i}" for i in range(120))
    rows = [
        (1, words, "en"), (2, words, "de"), (3, words.upper(), "en"), (4, "short", "en"), (5, "short", None), (6, None, None), (7, "", "en"), (8, words + " #", "de"),
        (9, "na " * 200, "en"), (10, "A# " * 150, "en"), (10, "twice", "en"), (None, words, "en"), (None, "alone", "en"), (None, "alone", "en"), (12, " \t " + words + "\n", "en"),
    ]
    labels = [(1, 1, 0), (2, 1, 1), (2, 0, 0), (4, None, 1), (5, 1, None), (9, 1, 0), (None, 1, 1), (99, 1, 1)]
    good = {i for i, quality, _ in labels if i and quality}
    toxic = {i for i, _, bad in labels if i and bad}

    def fails(doc_id, text):
        text = text or ""
        own = re.findall("[^\x20\x09-\x0d]+", text)
        smaller = [i for i, other, _ in rows if i is not None and (other or "") == text and (doc_id is None or i < doc_id)]
        judged = (len(own) < 100, 100 * len(set(own)) < 80 * len(own), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search("[#$%&*|]", text)), bool(smaller))
        return {letter for letter, failed in zip("ABCDE", judged, strict=True) if failed}

    expected = {}
    for part in {lang or "" for *_, lang in rows}:
        members = [(i, fails(i, text)) for i, text, lang in rows if (lang or "") == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order, 1):
                gone = [m for m in left if letter in m[1]]
                left = [m for m in left if letter not in m[1]]
                failing = [m for m in members if letter in m[1]]
                shapley[letter] += len(gone)
                expected[part, "".join(order), step] = [
                    letter, len(left), len(gone), len(failing) - len(gone), sum(m[1] == {letter} for m in members), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for key, values in expected.items():
            if key[0] == part:
                values.append(shapley[values[0]])
    docs = spark.createDataFrame([(*row, "m", 1) for row in rows], "doc_id bigint, text string, lang string, mask string, quality int")
    found = filter_audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): [r.letter, r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] for r in found.collect()}
    assert got == expected and found.count() == len(expected) == 3 * 600


def test_empty_tables(spark, definition):
    none = spark.createDataFrame([], SCHEMA)
    assert token_planes.read_documents(token_planes.write_token_files(none, definition)).count() == 0
    assert tokenizer_alignment.compare_tokenizers(none, definition, word_tokenizer.vocabulary_file(tokenizer_alignment.PIECES)).count() == 0
    assert filter_audit.audit_filters(none, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0
