"""Exact and near duplicates, contamination and repeated text against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from stratus.llm.contamination import drop_contaminated, find_contamination
from stratus.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from stratus.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from stratus.llm.repeated_passages import remove_repeated_passages
from stratus.llm.repeated_strings import remove_repeated_strings
from stratus.llm.suffixes import suffix_array

SCHEMA = "doc_id long, text string, n_tokens string, keep_id string, id string"


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in rows], SCHEMA)


def prose(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdefghij", k=r.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, a hub with many variants, and odd rows."""
    found = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "One TWO"), (6, "École A"), (7, "école a"), (8, "École a")]
    base = prose(1, 200)
    for k in range(40):  # variants like the base, but less like one another
        words = base.copy()
        for at in random.Random(k).sample(range(200), 5):
            words[at] = f"new{k}x{at}"
        found.append((100 + k, " ".join(words)))
    found += [(200, " ".join(base)), (201, " ".join(base).upper()), (202, " ".join(base))]
    found += [(300 + k, " ".join(prose(50 + k, 120))) for k in range(20)]
    long = " ".join(prose(99, 15000))
    return [*found, (400, long), (401, long + " end")]


def test_exact_duplicates(spark, rows):
    lower = {i: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for i, t in rows}
    got = {r["doc_id"]: r for r in find_exact_duplicates(frame(spark, rows), capacity=4).collect()}
    assert got.keys() == lower.keys()
    for i, text in lower.items():
        same = [j for j, t in lower.items() if t == text]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(same), len(same), i == max(same))
        assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_of_odd_rows(spark):
    docs = frame(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, "c")])
    assert find_exact_duplicates(docs).where("kept").count() == 3
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == ["a", "b", "c"]
    assert find_exact_duplicates(frame(spark, [])).count() == 0


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates(spark, rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    got = find_near_duplicates(frame(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(s), root(i), i == root(i)) for i, s in sets.items()}
    kept = drop_near_duplicates(frame(spark, [*rows, (None, "one two")]))
    assert kept.count() == len({root(i) for i in sets}) + 1


def test_near_duplicates_among_documents_with_common_text(spark):
    common = " ".join(prose(5, 400))
    rows = []
    for k in range(600):  # pairs that share a third of their own text; others stay below the least similarity
        shared = prose(10_000 + k, 36)
        rows += [(2 * k + n, " ".join([common, *shared, *prose(20_000 + 2 * k + n, 64)])) for n in (0, 1)]
    sets = [shingles(t) for _, t in rows]
    assert all(len(a & b) >= 0.75 * len(a | b) for a, b in zip(sets[::2], sets[1::2]))
    assert all(len(sets[0] & x) < 0.75 * len(sets[0] | x) for x in sets[2:])
    got = {r["doc_id"]: r["component_id"] for r in find_near_duplicates(frame(spark, rows)).collect()}
    assert got == {i: i - i % 2 for i, _ in rows}


def test_near_duplicates_of_nothing(spark):
    assert find_near_duplicates(frame(spark, [])).count() == 0
    assert find_near_duplicates(frame(spark, [(1, None), (2, "")])).where("kept").count() == 2


def test_contamination(spark):
    items = [(k, " ".join(prose(500 + k, n))) for k, n in enumerate((5, 9, 30, 90))] + [(8, None), (9, "a b")]
    long = prose(7, 8000)
    docs = [(k, " ".join([*long[:4000], t.upper(), *long[4000:]])) for k, t in items[:4]]
    words = items[3][1].split()
    docs += [(10, " ".join(words[:70])), (11, " ".join(words[:60])), (12, None), (13, ""), (14, "A, b."), (15, "a b c"), (15, "a b c")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["n_found"], r["n_shingles"])
           for r in find_contamination(frame(spark, docs), benchmark).collect()}
    assert got == {(0, 0, 1, 1), (1, 1, 5, 5), (2, 2, 26, 26), (3, 3, 86, 86), (10, 3, 66, 86), (14, 9, 1, 1)}
    clean = drop_contaminated(frame(spark, docs), benchmark)
    assert sorted(r["doc_id"] for r in clean.collect()) == [11, 12, 13, 15, 15]
    assert find_contamination(frame(spark, docs), benchmark.limit(0)).count() == 0


def test_suffix_array():
    r = random.Random(3)
    for _ in range(500):
        text = [r.randint(1, r.choice((1, 2, 9))) for _ in range(r.randint(0, 30))] * r.randint(1, 3) + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def without_repeated_strings(docs):
    """Each document's length, removed bytes, removed runs and what stays, by counting all strings."""
    raw = {i: (t or "").encode() for i, t in docs}
    places = Counter(text[k:k + 400] for text in raw.values() for k in range(len(text) - 399))
    expected = {}
    for i, text in raw.items():
        gone = bytearray(len(text))
        for k in range(len(text) - 399):
            if places[text[k:k + 400]] > 1:
                gone[k:k + 400] = b"\1" * 400
        kept = bytes(c for c, g in zip(text, gone) if not g)
        expected[i] = (len(text), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), kept)
    return expected


def strings_removed(frame, **options):
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
            for r in remove_repeated_strings(frame, **options).collect()}


def test_repeated_strings(spark):
    one, two = " ".join(prose(20, 300)), " ".join(prose(21, 300))
    docs = [(1, one), (2, two), (3, "x" + one[300:720] + two[5:404]), (4, two[5:405] + "é" * 300), (5, "ab" * 900),
            (6, None), (7, ""), (8, one[:399]), (9, two[100:900] + "end" + two[100:900])]
    expected = without_repeated_strings(docs)
    assert strings_removed(frame(spark, docs)) == expected
    assert strings_removed(frame(spark, docs), crowd=1) == expected
    assert remove_repeated_strings(frame(spark, [])).count() == 0


def test_strings_around_a_very_common_passage(spark):
    """A third of the documents quote one passage, some only a part of it, each between other text."""
    passage = " ".join(prose(30, 150))
    docs = []
    for k in range(60):
        own = " ".join(prose(3000 + k, 120))
        cut = random.Random(k).randint(0, 250)
        quoted = passage[cut:cut + random.Random(-k).randint(380, 600)] if k % 2 else passage
        docs.append((k, own[:300] + quoted + own[300:] if k % 3 == 0 else own))
    expected = without_repeated_strings(docs)
    assert sum(e[1] > 0 for e in expected.values()) >= 15
    for crowd in (2, 5):
        assert strings_removed(frame(spark, docs), crowd=crowd) == expected


def test_repeated_passages(spark):
    passage = "Aa bb cc. Dd ee ff! Gg hh ii? Jj kk."
    docs = [(1, f"First one. {passage}\nLast."), (2, f"{passage} Other."), (3, "Aa bb cc. Dd ee ff! No."), (4, None), (5, "")]
    got = {r["doc_id"]: (r["n_removed"], r["text"]) for r in remove_repeated_passages(frame(spark, docs), words=8).collect()}
    assert got == {1: (0, docs[0][1]), 2: (4, "Other."), 3: (0, docs[2][1]), 4: (0, ""), 5: (0, "")}
    assert remove_repeated_passages(frame(spark, [])).count() == 0


def test_passages_that_end_in_short_sentences(spark):
    words = iter(prose(11, 60))
    passage = " ".join(" ".join(next(words) for _ in range(n)) + "." for n in (3, 2, 12, 6, 6, 6, 1))
    docs = [(1, f"First one. {passage} Last."), (2, f"Other. {passage} More."), (3, passage)]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(frame(spark, docs)).collect()}
    assert got == {1: docs[0][1], 2: "Other. More.", 3: ""}


def test_passages_without_sentence_ends(spark):
    passage = " ".join(prose(7, 60))
    own = {i: " ".join(prose(700 + i, 40)) for i in range(1, 5)}
    short = "Yes. No. Well. Then. "
    docs = [(1, f"{own[1]} {passage} {own[1][:50]}"), (2, f"{own[2]} {passage}"), (3, f"{passage}\n{own[3]}"),
            (4, short + own[4]), (5, short + "Other."), (6, passage), (None, passage)]
    rows = remove_repeated_passages(frame(spark, docs)).collect()
    got = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(docs)
    for i in (1, 4, 5, None):
        assert (got[i]["n_removed"], got[i]["text"]) == (0, dict(docs)[i])
    middle = " ".join(passage.split()[15:45])
    for i in (2, 3, 6):
        assert got[i]["n_removed"] >= 3 and middle not in got[i]["text"]
        assert own.get(i, "")[:150] in got[i]["text"] or own.get(i, "")[-150:] in got[i]["text"]
