"""Languages, toxicity, archives, main text and mixtures on rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random

from stratus.llm.language import identify_document_languages, identify_page_languages
from stratus.llm.mixing import mix_documents, mix_sources, with_domain
from stratus.llm.toxicity import fit_toxicity, score_toxicity
from stratus.llm.warc import read_archives, write_archives
from stratus.sources.stored import new_folder

SYLLABLES = {"aa": "the and ing of to er re on".split(), "bb": "sch der ung ein keit ver ch zu".split()}


def text(r: random.Random, language: str, n: int) -> str:
    return " ".join("".join(r.choices(SYLLABLES[language], k=2)) for _ in range(n))


def test_languages(spark):
    r = random.Random(1)
    rows = [(i, text(r, language, r.randint(5, 60)), language, "host" + language) for i in range(200)
            for language in [("aa", "bb")[i % 2]]]
    # Held out: rows without a declared language are never fitted on.
    rows = [(i, t, lang if i < 150 else None, s) for i, t, lang, s in rows]
    rows += [(900, None, "aa", "hostaa"), (901, "12 34 !!", None, None), (902, "", "bb", "x"), (903, "12 34 !!", None, None)]
    got = {x["doc_id"]: x for x in identify_document_languages(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(got) == len(rows)
    assert all(got[i]["language"] == ("aa", "bb")[i % 2] and got[i]["accepted"] for i in range(200))
    assert not any(got[i]["accepted"] for i in range(900, 904))
    assert identify_document_languages(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def test_rare_languages_among_many(spark):
    rows = []
    for k in range(240):
        r = random.Random(k)
        syllables = ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(8)]
        name = "q" + chr(97 + k // 26) + chr(97 + k % 26)
        for n in range(3 if k < 210 else 2):
            words = " ".join("".join(r.choices(syllables, k=2)) for _ in range(40))
            rows.append((10 * k + n, words, name + ["", "-US", "_gb"][n], None))
    got = identify_document_languages(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(got) == len(rows)
    names = {i: lang[:3] for i, _, lang, _ in rows}
    assert all(x["language"] == x["text_language"] == names[x["doc_id"]] and x["accepted"] for x in got)


def test_page_languages_use_the_host_where_text_is_thin(spark):
    r = random.Random(2)
    rows = [(i, f"http://www.{x}.example.{x}/p{i}", f'<html lang="{x}"><body><p>{text(r, x, 30)}</p></body></html>')
            for i in range(100) for x in [("aa", "bb")[i % 2]]]
    rows += [(200, "http://www.bb.example.bb/", "<p>on</p>"), (201, None, None)]
    got = {x["page_id"]: x for x in identify_page_languages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i]["language"] == ("aa", "bb")[i % 2] for i in range(100))
    assert got[200]["probability"] < 1 and not got[201]["accepted"]


def test_toxicity(spark):
    r = random.Random(3)
    rows = []
    for i in range(600):
        words = text(r, "aa", 40).split()
        for _ in range((i % 4 == 0) * r.randint(1, 6)):
            words.insert(r.randrange(len(words)), r.choice(["vile", "scum"]) + r.choice(["", "ish"]))
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([*rows, (700, None), (701, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = {x["doc_id"]: x for x in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    held_out = range(400, 600)
    assert sum(got[i]["toxic"] == (i % 4 == 0) for i in held_out) >= 0.97 * len(held_out)
    assert not got[700]["toxic"] and not got[701]["toxic"]
    assert all(0 <= x["severity"] <= 1 for x in got.values())
    unlabelled = score_toxicity(docs, fit_toxicity(docs, labels.limit(0)))
    assert unlabelled.where("toxic").count() == 0


def test_toxicity_grades_follow_the_labels(spark):
    """Made-up labels with three values: the worst texts hold more of the same words."""
    r = random.Random(8)
    grades = {i: i % 3 for i in range(900)}
    docs = spark.createDataFrame([(i, " ".join(text(r, "aa", 30).split() + r.sample(["vile", "scum", "filth", "vermin", "trash", "rot"], 3 * g)))
                                  for i, g in grades.items()], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 2 * g) for i, g in grades.items() if i < 600], "doc_id long, toxic int")
    got = {x["doc_id"]: x for x in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert sum(got[i]["grade"] == grades[i] for i in range(600, 900)) >= 0.95 * 300
    assert all(got[i]["toxic"] == (g > 0) for i, g in grades.items())


def test_archives_round_trip(spark):
    inner = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "http://a/\r\nX: y", "<p>é</p>"), (2, None, None), (3, "u", ""), (4, "u", inner), (5, "u", "<p>é</p>"),
             (6, "u", "z" * 500_000), (7, "u", inner)]
    path = new_folder(spark, "warc-test")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    last = {(h or ""): i for i, _, h in pages}
    expected = {(str(i), len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
                 "response" if last[h or ""] == i else "revisit", None if last[h or ""] == i else str(last[h or ""]))
                for i, _, h in pages}
    got = [(x["page_id"], x["payload_bytes"], x["payload_digest"], x["record_type"], x["refers_to"])
           for x in read_archives(spark, path).collect()]
    assert len(got) == len(pages) and set(got) == expected


def test_mixture_gives_shortages_to_siblings_first(spark):
    rows = [(i, "w " * 10, d, s) for d, s, start, n in (("a", "x", 0, 10), ("a", "y", 1000, 400), ("b", "z", 5000, 400))
            for i in range(start, start + n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, source string")
    got = {tuple(x)[:2]: x["tokens"] for x in mix_sources(docs, ["domain", "source"], {}, budget=4000, max_epochs=2)
           .groupBy("domain", "source").agg({"*": "count"}).withColumnRenamed("count(1)", "tokens").collect()}
    # Source x holds 200 tokens at most, so y takes 1800 of the 2000 for its domain.
    assert got == {("a", "x"): 10, ("a", "y"): 180, ("b", "z"): 200}
    odd = spark.createDataFrame([(1, None, None, None), (1, None, None, None), (None, "a b", "d", None)],
                                "doc_id long, text string, domain string, source string")
    assert mix_sources(odd, ["domain", "source"], {}).count() == 3
    assert mix_sources(odd.limit(0), ["domain", "source"], {}).count() == 0


def test_mixture_equals_brute_force(spark):
    """Budgets poured in by small steps, and prefixes of each leaf in its seeded order."""
    r = random.Random(9)
    rows = [(i, "w " * r.randint(1, 30), *r.choice([("a1", "en"), ("a2", "en"), ("a2", "de"), ("b-7", "en"), ("c", "fr"), (None, None)]), "x", 5)
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, epochs string, last int")
    assert {x["source"]: x["domain"] for x in with_domain(docs).collect()} == {"a1": "a", "a2": "a", "b-7": "b", "c": "c", None: ""}
    assert with_domain(docs, {"a1": "z"}).where("domain = 'z'").count() == sum(row[2] == "a1" for row in rows)
    got = mix_documents(docs).collect()
    assert {x["doc_id"] for x in got} <= set(range(600)) and all(x["epochs"] == "x" and x["last"] == 5 for x in got)
    size = {}
    for _, words, source, lang, *_ in rows:
        leaf = ((source or "")[:1], lang, source)
        size[leaf] = size.get(leaf, 0) + len(words.split())
    weight = {"en": 5.0, "de": 2.0, "fr": 2.0}

    def share(leaves, budget, depth):
        """Equal steps by weight; a child that is full leaves the rest to the others."""
        if depth == 3:
            return {leaves[0]: budget}
        children = {}
        for leaf in leaves:
            children.setdefault(leaf[depth], []).append(leaf)
        room = {c: 4.0 * sum(size[x] for x in own) for c, own in children.items()}
        given, still = dict.fromkeys(children, 0.0), set(children)
        while still and budget > 1e-9:
            total = sum(weight.get(c, 1.0) for c in still)
            step = min(budget / total, *((room[c] - given[c]) / weight.get(c, 1.0) for c in still))
            for c in still:
                given[c] += step * weight.get(c, 1.0)
            budget -= step * total
            still = {c for c in still if room[c] - given[c] > 1e-9}
        return {k: v for c, own in children.items() for k, v in share(own, given[c], depth + 1).items()}

    budgets = share(list(size), float(sum(size.values())), 0)
    for leaf, budget in budgets.items():
        taken = sum(x["copies"] * x["n_tokens"] for x in got if ((x["source"] or "")[:1], x["lang"], x["source"]) == leaf)
        assert budget - 1e-6 <= taken < budget + 30  # the document in which the prefix ends belongs to it
