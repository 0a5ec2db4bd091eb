"""Aligned tokens against brute force over all pairs, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from stratus.llm import token_alignment
from stratus.llm.token_alignment import align_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, id string, chunk string, links string"


@pytest.fixture(scope="module")
def models():
    a = Tokenizer.from_file(BYTE_LEVEL)
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*shown}))}
    b = sentencepiece.SentencePieceProcessor(model_file=PIECES)

    def encode_a(text):
        return [(i, len([byte[c] for c in a.id_to_token(i)])) for i in a.encode(" " + text, add_special_tokens=False).ids]

    def encode_b(text):
        return [(i, 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())) for i in b.encode(text)]

    return encode_a, encode_b


def ranges(tokens):
    start, found = 0, []
    for i, size in tokens:
        found.append((start, start + size, i))
        start += size
    return found


def expected(texts, models):
    docs, frequency = [], Counter()
    for text in texts:
        if not text or "▁" in text:
            docs.append(None)
            continue
        a, b = (ranges(encode(text)) for encode in models)
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        frequency.update(links)
        cuts = sorted({x[1] for x in a} & {y[1] for y in b})
        groups = ["|".join(",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in (a, b))
                  for low, high in zip([0, *cuts], cuts)]
        docs.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = Counter()
    for (_, b), n in frequency.items():
        most[b] = max(most[b], n)
    return [(0, 0, 0, 0, 0, 0, "") if d is None else (
        *d[:3], len(d[3]), sum(frequency[x] == most[x[1]] for x in d[3]), sum(frequency[x] for x in d[3]), d[4]) for d in docs]


@pytest.mark.parametrize("chunk", [1, 500, 2_000_000])
def test_equals_brute_force(spark, models, monkeypatch, chunk):
    monkeypatch.setattr(token_alignment, "CHUNK_CHARS", chunk)
    r = random.Random(7)
    words = "the and tokenization Übergrößen naïve 漢字 🙂👍 <|endoftext|> <s> <0x41> don't 1234567 \n \t   \x00 é".split(" ")
    texts = [None, "", " ", "a", "  two  spaces ", "has ▁ in it", "<|endoftext|>", "</s><s>", "　 x﻿"]
    texts += [" ".join(r.choices(words, k=r.randint(1, 40))) for _ in range(40)]
    texts += [texts[-1]] * 3
    frame = spark.createDataFrame([(i, t, "x", None, "y") for i, t in enumerate(texts)], SCHEMA)
    got = {x[0]: tuple(x)[1:] for x in align_tokens(frame, BYTE_LEVEL, PIECES).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()}
    assert got == dict(enumerate(expected(texts, models)))


def test_long_and_missing_texts(spark, models):
    texts = [" " * 1_000_000, "x" * 300_000, "word " * 100_000]
    frame = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    got = {x["doc_id"]: x for x in align_tokens(frame, BYTE_LEVEL, PIECES).collect()}
    for i, text in enumerate(texts):
        a, b = (encode(text) for encode in models)
        assert (got[i]["n_a"], got[i]["n_b"]) == (len(a), len(b))
        assert got[i]["n_best"] <= got[i]["n_links"] <= len(a) + len(b)
    assert align_tokens(spark.createDataFrame([], SCHEMA), BYTE_LEVEL, PIECES).count() == 0
