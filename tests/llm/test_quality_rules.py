"""Counts and verdicts of the quality rules, on texts made up for the tests."""

from __future__ import annotations

import random
import re

from stratus.llm.quality_rules import judge_quality

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, limits string"
SPACES = r"[^\x20\x09-\x0D]+"


def expected(text: str | None) -> tuple:
    """Brute force: every pair of windows and every pair of lines is compared."""
    text = text or ""
    words = re.findall(SPACES, text)
    runs = [words[k:k + 3] for k in range(len(words) - 2)]
    again = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
    lines = text.split("\n")
    copies = [line for k, line in enumerate(lines) if re.search(SPACES, line) and line in lines[:k]]
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(copies), len(again), failed


def prose(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(3, 7))) for _ in range(n))


def judged(spark, rows):
    frame = spark.createDataFrame([(*row, "x", None) for row in rows], SCHEMA)
    return {x["doc_id"]: x for x in judge_quality(frame).collect()}


def test_counts(spark):
    r = random.Random(1)
    phrase = prose(r, 4)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a a a a", "a a a", "x y z x y z", "é é b c", "a\n\na\n a\na\r\n\n",
             "## a | b\n## a | b", *[prose(r, n) for n in (49, 50, 51, 3000)],
             *[" ".join(r.choices([phrase, *phrase.split(), "\n", "<b>", "**"], k=60)) for _ in range(30)]]
    got = judged(spark, [(i, t, "aa", None) for i, t in enumerate(texts)])
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        x = got[i]
        assert (x["n_words"], x["word_chars"], x["n_symbols"], x["n_dup_lines"], x["n_repeat_words"], x["base_failed"]) == expected(text)
        assert not (x["base_failed"] and x["kept"])


def test_limits_follow_language_and_source(spark):
    r = random.Random(2)
    rows = []
    for k in range(600):
        words = prose(r, 80).split()
        source = "code" if k % 3 == 0 else "news"
        if source == "code":  # usual there
            words[::4] = ["#" + w for w in words[::4]]
        rows.append((k, " ".join(words), "aa", source))
    noisy = ["###" + w for w in prose(r, 80).split()]
    rows += [(1000, " ".join(noisy), "aa", "news"), (1001, " ".join(noisy), "aa", "code"),
             (1002, " ".join(["#" + w if k % 4 == 0 else w for k, w in enumerate(prose(r, 80).split())]), "aa", "news"),
             # A source with few documents goes by its language, a language with few by all.
             (1003, " ".join(noisy), "aa", "rare"), (1004, prose(r, 80), "aa", "rare"),
             (1005, " ".join(noisy), None, None), (1006, prose(r, 80), None, None),
             (1007, prose(r, 80).replace(" ", "xxxxxxxxxxxxxxx "), "aa", "news")]
    got = judged(spark, rows)
    assert {i for i, x in got.items() if not x["kept"]} == {1000, 1001, 1002, 1003, 1005, 1007}


def test_few_or_no_documents(spark):
    assert judged(spark, []) == {}
    assert judged(spark, [(1, prose(random.Random(3), 60), None, None), (1, None, "aa", "b")])[1] is not None
