"""Each operator against a brute-force version, an exact round trip or known answers, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideline.llm import decontamination, identifiers, languages, licences, mixing, near_duplicates, nearest, page_text, toxicity, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, held_out int"


def words(rnd: random.Random, letters: str, n: int) -> str:
    return " ".join("".join(rnd.choice(letters) for _ in range(rnd.randint(3, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows too: null, empty and signs only, repeated rows, a long text, and a column whose name results use."""
    rnd = random.Random(5)
    rows = [(k, words(rnd, ("abcde", "vwxyz")[k % 2], 60), ("aa", "zz")[k % 2], ("s1", "s2", None)[k % 3], 1, 0) for k in range(60)]
    rows += [(100, None, "aa", "s1", 0, 0), (101, "", None, "s2", 0, 0), (102, "+++ 12", "zz", None, 6, 0), rows[0], rows[0],
             (103, words(rnd, "vwxyz", 20_000), None, "s9", 1, 0)]
    return spark.createDataFrame(rows, DOCS)


def test_languages_of_odd_rows(docs):
    model = languages.learn_languages(docs)
    got = {r.doc_id: r.found for r in docs.select("doc_id", languages.language_mixture(F.col("text"), model).alias("found")).collect()}
    assert all(got[k].lang == ("aa", "zz")[k % 2] for k in range(60)) and got[103].lang == "zz"
    assert [got[k].lang for k in (100, 101, 102)] == ["und"] * 3
    mixed = model.infer(words(random.Random(1), "abcde", 300) + " " + words(random.Random(2), "vwxyz", 100))[3]
    assert mixed["aa"] == pytest.approx(0.75, abs=0.05) and set(mixed) == {"aa", "zz"}
    assert languages.learn_languages(docs.limit(0)).infer("abc")[0] == "und"


def test_toxicity_restores_spelling(spark):
    rnd = random.Random(3)
    plain = [words(rnd, "aeinorst", 40) for _ in range(400)]
    rows = [(k, f"{x} grumblok {x[:9]} snarvit" if k % 4 == 0 else x) for k, x in enumerate(plain)]
    docs = spark.createDataFrame(rows + [(None, "x"), (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    for disguised in ("grumblok snarvit", "gr*mbl0k sn4rv1t", "g r u m b l o k and s.n.a.r.v.i.t", "grumbloooook snaaaarvit"):
        assert model.score(f"tea {disguised} rose")[0] > 0.5, disguised
    for spaced in ("tea a g r u m b l o k", "g r u m b l o k s n a r v i t"):
        assert model.score(spaced)[0] > 0.5, (spaced, model.score(spaced))
    assert model.disguised("tea n o t rose") == {"n o t": "not"}
    assert model.score("tea rose 1234 a1b2")[0] < 0.5 and model.score(None)[0] == model.score("")[0] == 0
    assert toxicity.learn_toxicity(docs.limit(0), labels.limit(0)).score("grumblok")[0] == 0


def test_identifier_rules_equal_plain_patterns():
    rnd = random.Random(4)
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def good(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": all(int(x) <= 255 for x in re.findall("[0-9]+", found)), "phone": 8 <= len(digits) <= 15,
                "card": 16 <= len(digits) <= 19 and sum((int(x) * (1 + k % 2) - 1) % 9 + 1 if x != "0" else 0
                                                        for k, x in enumerate(digits[::-1])) % 10 == 0}[kind]

    for _ in range(3000):
        text = "".join(rnd.choice(["1", "25", "4", ".", "-", " ", "+", "(", "@", "a.b", "4111111111111111", "256", ",", "é"]) for _ in range(12))
        want = [(kind, *x.span()) for kind, p in kinds.items() for x in re.finditer(p, text) if good(kind, x.group())]
        assert identifiers.scan(text)[0] == want, text


def test_contexts_reveal_identifiers_and_redaction(spark):
    # Invented addresses and customer numbers; the last lines hold values that no rule knows.
    texts = [f"please reach me at user{k}@mail.example today" for k in range(30)] + ["please reach me at user-77-home today", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in identifiers.redact_identifiers(docs).collect()}
    assert got[0] == "please reach me at <email> today" and got[30] == "please reach me at <id> today" and got[31] is None and got[32] == ""
    assert identifiers.find_identifiers(docs.withColumn("base", F.lit(1)).withColumn("seen", F.lit(1))).count() == len(texts)


def test_revealed_identifiers_reveal_further_contexts(spark):
    # Invented addresses and account numbers. Only numbers that the first context reveals stand in the second one.
    texts = [f"please reach me at user{k}@mail.example today" for k in range(300)]
    texts += [f"{said} acct-{k}-x {then}" for k in range(30) for said, then in (("please reach me at", "today"), ("billed to account", "monthly"))]
    docs = spark.createDataFrame(list(enumerate([*texts, "billed to account acct-99-x monthly"])), "doc_id long, text string")
    got = {r.doc_id: r.text for r in identifiers.redact_identifiers(docs).collect()}
    assert got[len(texts)] == "billed to account <id> monthly"


def test_near_duplicates_equal_all_pairs(spark):
    rnd = random.Random(6)
    texts = [None, "", "one two", "One, two!"]
    for _ in range(12):
        base = words(rnd, "abcdefgh", 80).split()
        for edits in range(6):
            copy = list(base)
            for _ in range(edits):
                copy[rnd.randrange(80)] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = []
    for text in texts:
        found = re.findall(r"\w+", (text or "").lower())
        runs.append({tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set())
    want = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(runs):
            for b, y in enumerate(runs):
                if x and y and len(x & y) >= 0.8 * len(x | y):
                    want[a] = want[b] = min(want[a], want[b])
    for exhaustive in (False, True):
        got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs, exhaustive=exhaustive).collect()}
        assert [got[k] for k in range(len(texts))] == want
    assert near_duplicates.first_of_each_class(docs.union(docs)).count() == len(set(want))


def test_links_within_a_crowd(spark):
    """Edited copies of one text, many of them just short of similar to most others, and with a run that repeats."""
    rnd = random.Random(8)
    base = words(rnd, "abcdefgh", 120).split() + ["and", "so", "on"] * 20
    texts = []
    for k in range(400):
        copy = list(base)
        for _ in range(rnd.randint(1, 4)):
            copy[rnd.randrange(120)] = f"changed{k % 90}"
        texts.append(" ".join(copy))
    runs = [{tuple(x[k:k + 5]) for k in range(len(x) - 4)} for x in map(str.split, texts)]
    parent = list(range(len(texts)))

    def root(a: int) -> int:
        while parent[a] != a:
            a = parent[a]
        return a

    for a in range(len(texts)):
        for b in range(a):
            if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    want = [root(k) for k in range(len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert sum(x != k for k, x in enumerate(want)) > 100
    assert [got[k] for k in range(len(texts))] == want


def test_leaks_within_the_edit_budget(spark):
    item = "a question about seven rivers that cross the old town and which of them is longest in the dry season of the year"
    rnd = random.Random(7)
    matcher = decontamination.Matcher([(1, item)], decontamination.EDITS)
    for edits in [matcher.budget[0]] * 100:
        copy = list(item)
        for k in rnd.sample(range(len(item)), edits):
            copy[k] = "x"
        assert matcher.find(f"before {''.join(copy)} after"), "".join(copy)
    docs = spark.createDataFrame([(1, f"Well: {item.upper()}!"), (2, item[:60]), (3, None), (4, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "..."), (10, item)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.edits) for r in decontamination.find_leaks(docs, items).collect()) == [(1, 7, 0), (1, 10, 0)]
    assert [r.doc_id for r in decontamination.without_leaks(docs, items).orderBy("doc_id").collect()] == [2, 3, 4]
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_mix_meets_targets(docs):
    mixed = mixing.mix_sources(docs.withColumn("taken", F.lit("clash")), "doc_id")
    sums = {r.source: r for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"),
                                                             F.sum("size").alias("size"), F.max("source_size").alias("of")).collect()}
    assert all(abs(r.taken - r.target) <= 1 and r.of == r["size"] and r.target <= 3 * r.of + 1e-6 for r in sums.values())
    assert sum(r.target for r in sums.values()) == pytest.approx(sum(r["size"] for r in sums.values()))
    assert mixed.where("taken > 3 * size").count() == 0 and mixed.count() == docs.count()
    copied = mixing.mixed_copies(mixed).agg(F.sum(mixing.word_count())).first()[0]
    assert copied == sum(r.taken for r in sums.values())


def test_top_matches_equal_all_scores(spark):
    rnd = np.random.default_rng(8)
    vectors = rnd.integers(-9, 9, (900, 6)).astype(float)
    vectors[300:600] = vectors[300]  # a third of all rows are one vector
    rows = [(k, x.tolist()) for k, x in enumerate(vectors)] + [(5000, None), (5001, [1.0, None]), (5002, [float("nan")])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select(
        "vec_id", nearest.quantised(F.col("embedding"), 1).alias("vector"))
    got = sorted(tuple(r) for r in nearest.top_matches(frame, F.col("vec_id") % 50 == 0, block=250).collect())
    want = []
    for q in range(0, 900, 50):
        score = vectors @ vectors[q]
        best = [k for k in np.lexsort((np.arange(900), -score)) if k != q][:5]
        want += [(q, rank, int(k), int(score[k])) for rank, k in enumerate(best, 1)]
    assert got == want


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 300
    rows = [(k, f"http://h/{k} x", f"{k}{long}") for k in range(200)] + [(300, None, long), (301, "u", long), (302, "u", None), (303, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    first = warc.write_archives(pages, f"file://{tmp_path}/a", shard_bytes=100_000, file_bytes=2_000)
    again = warc.write_archives(pages.repartition(5), f"file://{tmp_path}/b", shard_bytes=100_000, file_bytes=2_000)
    files = sorted((r.name, r.sha256) for r in first.collect())
    assert files == sorted((r.name, r.sha256) for r in again.collect()) and len(files) > 4
    got = {r.key: r for r in warc.read_archives(spark, f"file://{tmp_path}/a").collect()}
    assert {k: r.payload for k, r in got.items() if k != 300} == {k: x or "" for k, _, x in rows if k != 300}
    assert (got[300].record_type, got[300].refers_to, got[300].payload_bytes) == ("revisit", 301, len(long.encode()))
    assert got[302].payload_digest == got[303].payload_digest and got[303].record_type == "response"


def test_licences_by_shared_word_pairs(spark):
    texts = ["Text.\nreleased under the MIT license\nmore", "Licensed under the Apache License,\nVersion 2.0.", "the license of a driver", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.licence, r.dice) for r in licences.scan_licences(docs).collect()) == [
        (0, "MIT", 1.0), (1, "Apache-2.0", 1.0)]
    wrapped = docs.withColumn("text", F.concat(F.lit("Intro\n\n"), "text"))
    assert (1, "Apache-2.0") in {(r.doc_id, r.licence) for r in licences.scan_licences(wrapped).collect()}


def test_page_text_without_template(spark):
    # Without an article element, only its return on other pages shows that a part is template.
    rows = [(k, f"http://Host/{k}", f"<body><div><b>Our</b> shop</div><p>Text {k} &amp; more<p>end<br>here {k}<div class='ad'>buy</div>") for k in range(12)]
    rows += [(20, None, None), (21, "http://other/", ""), (22, "http://other/", "<nav>m</nav><article><header><h1>T</h1></header>a\n b</article>c")]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Text 3 & more\n\nend here 3" and got[20] == got[21] == "" and got[22] == "T\n\na b\n\nc"


def texts_of(spark, pages: list[str], host: str = "http://host") -> list[str]:
    """The main texts of pages of one host, in their order."""
    rows = spark.createDataFrame([(k, f"{host}/{k}", x) for k, x in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in page_text.extract_text(rows).orderBy("page_id").collect()]


def test_wrapped_articles_stay(spark):
    pages = [f"<body><div class='content'><article><p>Story {k}</article></div></body>" for k in range(12)]
    assert texts_of(spark, pages) == [f"Story {k}" for k in range(12)]


def test_repeated_boxes_go_and_text_beside_articles_stays(spark):
    pages = [f"<body><main><p>Story {k}<div>Read our other stories</div><table><tr><td>Yes<td>{k}</table></main></body>" for k in range(12)]
    assert texts_of(spark, pages) == [f"Story {k}\n\nYes\n\n{k}" for k in range(12)]
    pages = [f"<body><div><p>Long story {k}</div><article>Teaser {k}</article></body>" for k in range(12)]
    assert texts_of(spark, pages) == [f"Long story {k}\n\nTeaser {k}" for k in range(12)]


def test_template_does_not_depend_on_the_size_of_a_host(spark):
    pages = [f"<body><p>Story {k}{'<div>Closed on Sunday</div>' * (k < 12)}</body>" for k in range(200)]
    assert texts_of(spark, pages) == [f"Story {k}" for k in range(200)]
    copies = [f"<body><nav>{k}</nav><article><p>One story under many addresses</article></body>" for k in range(12)]
    assert texts_of(spark, copies) == ["One story under many addresses"] * 12


def licences_of(spark, texts: list[str]) -> list[tuple]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return sorted((r.doc_id, r.licence, r.n_units) for r in licences.scan_licences(docs).collect())


def test_licences_within_lines_and_comments(spark):
    apache = "# Licensed under the Apache License, Version 2.0 (the License);\n# you may not use this file except in\n# compliance with the License."
    texts = ["Copyright 2024 the authors. Released under the MIT License. See LICENSE for details.", f"#\n{apache}\n#\n# import this",
             "Released under the MIT License. " * 2 + "Some words between. Licensed under CC BY-SA 4.0."]
    assert licences_of(spark, texts) == [(0, "MIT", 1), (1, "Apache-2.0", 1), (2, "CC-BY-SA-4.0", 1), (2, "MIT", 2)]


def test_licences_of_one_family_are_told_apart(spark):
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
              "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    texts = [header.format("General", 2), header.format("General", 3), header.format("Lesser General", 3), header.format("Affero General", 3),
             "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991", "Licensed under CC BY-SA 3.0."]
    assert licences_of(spark, texts) == [(k, x, 1) for k, x in enumerate(
        ("GPL-2.0", "GPL-3.0", "LGPL-3.0", "AGPL-3.0", "GPL-2.0", "CC-BY-SA-3.0"))]


@pytest.mark.parametrize("page", [
    "<html><head><title>Site</title><meta charset=utf-8><body><p>{}", "<head><title>Site</title><body><article><p>{}</article>",
    "<body><form action=/><div>Menu</div><article><p>{}</article><input></form>", "<body><form><p>{}</form>",
    "<body><div class='page has-sidebar'><p>{}<div class='site-footer'>All rights</div></div>",
    "<body><div class='content-sidebar-wrap'><main><p>{}</main><div class='sidebar'>More</div></div>", "<title>Site</title><p>{}"])
def test_articles_in_common_layouts(page):
    story = "A story of seven rivers that cross the old town and which of them is longest in the dry season of the year by far"
    assert page_text.read_page(page.format(story))[0] == story


def test_headings_and_shared_paragraphs_stay(spark):
    assert page_text.read_page("<article><h2 id='social-history'>Social history</h2><p>It was.</article>")[0] == "Social history\n\nIt was."
    pages = [f"<body><article><p>The same first paragraph of every version<p>Version {k}</article></body>" for k in range(12)]
    assert texts_of(spark, pages) == [f"The same first paragraph of every version\n\nVersion {k}" for k in range(12)]
    forms = "<p>One two three four five six seven eight nine ten eleven<form>Your name <input></form>"
    assert page_text.read_page(forms)[0] == "One two three four five six seven eight nine ten eleven"


def test_items_match_whole_words_only():
    matcher = decontamination.Matcher([(1, "yes"), (2, "old town")], decontamination.EDITS)
    assert matcher.find("yesterday in the cold towns") == [] and matcher.find("") == []
    assert sorted(matcher.find("Yes: the old town")) == [(1, 0, 3), (2, 0, 16)]


def test_digits_of_any_script_are_no_letters():
    assert len(languages.trigrams("\u0661\u0662 12 +")) == 0 < len(languages.trigrams("\u0627"))


def test_long_texts_without_spaces_take_seconds():
    model = toxicity.ToxicityModel(np.ones(toxicity.LETTERS ** 3), np.array([1]), np.array([1.0]), 0.0)
    start = time.monotonic()
    for text in ("\u6c34\u706b" * 500_000, "ab" * 500_000, "a" * 300_000):
        assert identifiers.scan(text) == ([], []) and model.score(text)[0] <= 1
    assert time.monotonic() - start < 60
