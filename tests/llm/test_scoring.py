"""Source audits, target sampling and quality scores against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tideline.llm import quality, source_audit, target_sampling

AUDIT_TEXTS = "row long, text string, lang string, source string, chunk string"


def plain_audit(rows: list[tuple], top: int) -> set[tuple]:
    """The whole audit from term counts of single documents."""
    out = set()
    texts = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda x: x[0].lower(), text or "")))
             for _, text, lang, source, _ in rows]
    for lang in {x[0] for x in texts}:
        mine = [x for x in texts if x[0] == lang]
        held = Counter(term for _, _, terms in mine for term in set(terms))
        kept = sorted((t for t, n in held.items() if n >= 3), key=str.encode)

        def shares(found: list[list[str]]) -> list[int]:
            n = Counter(t for terms in found for t in terms if held[t] >= 3)
            return [1 + 10 ** 9 * (n[t] + 1) // (sum(n.values()) + len(kept)) for t in kept], n

        q, _ = shares([x[2] for x in mine])
        groups = {s: shares([x[2] for x in mine if x[1] == s]) for s in {x[1] for x in mine}}
        for source, (p, n) in groups.items():
            pairs = [(sum((a - b) ** 2 // b for a, b in zip(p, other[0])), s) for s, other in groups.items() if s != source]
            terms = [((a - b) ** 2 // b, t) for a, b, t in zip(p, q, kept) if n[t] and a > b]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.fixture(scope="module")
def audited():
    rnd = random.Random(2)
    signs = ["Alpha", "alpha,", "beta-gamma", "gamma", "Été", "été x", "\U0001d4b3z", "10", "--", "d'or", "ha-ha", "zeta"]
    rows = [(k, "".join(rnd.choice(signs) + rnd.choice(" \n\t") for _ in range(rnd.randrange(30))), rnd.choice(["en", "fr", None]),
             rnd.choice(["s1", "s2", "é", None]), "") for k in range(60)]
    rows += [(100, None, "en", "silent", ""), (101, "", "xx", "s1", ""), (102, "only here", "xx", "s2", ""), rows[3], rows[3]]
    # Two words that two chunks each share between the same two documents, and one that three do.
    return rows + [(110, "rare rare, some(thing common", "yy", "a", ""), (111, "rare rare, (thing thing. common", "yy", "b", ""), (112, "thing common", "yy", "b", "")]


def test_audit_equals_plain_counts(spark, audited):
    docs = spark.createDataFrame(audited, AUDIT_TEXTS)
    got = [tuple(r) for r in source_audit.audit_sources(docs, top=4).collect()]
    want = plain_audit(audited, 4)
    assert len(got) == len(want) and set(got) == want
    assert {r[3] for r in got if r[0] == "yy" and r[2] == "term"} == {"thing", "common"}
    assert source_audit.audit_sources(docs.limit(0)).count() == 0


def test_larger_batches_keep_equal_keys_together():
    # Sorted keys in batches of two, with a run that fills several.
    keys = ["a", "b", "b", "c", "c", "c", "c", "c", "d", "e"]
    batches = [pa.RecordBatch.from_pydict({"k": keys[k: k + 2]}) for k in range(0, 10, 2)]
    got = [x["k"].to_pylist() for x in source_audit.gathered(batches, lambda held: sum(map(len, held)) >= 3, ("k",))]
    assert sum(got, []) == keys and len(got) == 3
    assert not any(set(x) & set(y) for x, y in zip(got, got[1:]))


def runs_of(text: str | None) -> list[int]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return [zlib.crc32(x.encode()) % 50 for x in [*found, *map(" ".join, zip(found, found[1:]))]]


def test_sample_equals_plain_ranking(spark):
    rnd = random.Random(9)
    some = ["Été", "two2", "a_b", "RIVER", "sea,", "Tide", "x"]
    rows = [(k, " ".join(rnd.choices(some[k % 3:], k=rnd.randrange(60))), 0) for k in range(300)]
    rows += [(400, None, 0), (401, "", 0), (402, "+++", 0), (403, "tide " * 5000, 0)]
    wanted = ["the tide, a river", None, "tide"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words int")
    target = spark.createDataFrame([(x,) for x in wanted], "text string")
    got = {r.doc_id: tuple(r)[1:] for r in target_sampling.resample(docs, target, buckets=50).collect()}
    s, t = (Counter(b for x in texts for b in runs_of(x)) for texts in ([r[1] for r in rows], wanted))
    size, aim = s.total() + 50, t.total() + 50
    want = {}
    for key, text, _ in rows:
        runs = runs_of(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * size / ((s[b] + 1) * aim))) for b in runs) // max(1, len(runs))
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        want[key] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((k for k, x in want.items() if x[0] >= 39), key=lambda k: (-want[k][2], k))
    for rank, key in enumerate(fit[:25 * len(fit) // 100], 1):
        want[key][3] = rank
    assert got == {k: tuple(x) for k, x in want.items()}
    assert target_sampling.resample(docs.limit(0), target).count() == 0
    twice = [r["rank"] for r in target_sampling.resample(docs.union(docs), target.limit(0)).collect() if r["rank"]]
    assert sorted(twice) == list(range(1, 50 * len(fit) // 100 + 1))


def test_attention_finds_the_bad_passage(spark):
    # Texts are alike but for one passage, which in bad ones is full of signs.
    rnd = random.Random(4)

    def text(bad: bool) -> str:
        passages = [" ".join("".join(rnd.choices("abcdeino", k=rnd.randint(2, 8))) for _ in range(60)) for _ in range(rnd.randint(2, 9))]
        if bad:
            passages[rnd.randrange(len(passages))] = " ".join(f"{rnd.choice('aeo')}$$$" for _ in range(60))
        return " ".join(passages)

    rows = [(k, text(k % 3 == 0)) for k in range(400)] + [(None, "a"), (900, None), (901, ""), (902, "x" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)] + [(None, 1), (5, None), (5000, 1)], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels)
    right = [(model.score(x) >= 0.5) == (k % 3 > 0) for k, x in rows[300:400]]
    assert np.mean(right) >= 0.95
    assert all(0 <= model.score(x) <= 1 for x in (None, "", "   ", "\n", "x" * 100_000))
    assert quality.learn_quality(docs.limit(0), labels).score("tea") == 0.5


def test_attention_slopes_equal_differences():
    rnd = np.random.default_rng(3)
    sizes, good = np.array([3, 1, 4]), np.array([1.0, 0.0, 1.0])
    rows = rnd.normal(size=(8, quality.WIDTH)).astype(np.float64)
    model = quality.QualityModel(np.zeros(quality.WIDTH), np.ones(quality.WIDTH), 5)
    model.attention, model.out = rnd.normal(size=5), rnd.normal(size=quality.WIDTH) / 10
    starts, bag = np.cumsum(sizes) - sizes, np.repeat(np.arange(3), sizes)

    def loss() -> float:
        odds = model.forward(rows, starts, bag)[-1]
        return float(np.mean(np.log1p(np.exp(odds)) - good * odds))

    slopes = model.slopes(rows, starts, bag, good)
    for name, slope in zip(("tanh", "gate", "attention", "out", "base"), slopes, strict=True):
        x = getattr(model, name).astype(np.float64)
        setattr(model, name, x)
        at = tuple(rnd.integers(0, n) for n in x.shape)
        before, x[at] = x[at], x[at] + 1e-5
        high = loss()
        x[at] = before - 1e-5
        assert (high - loss()) / 2e-5 == pytest.approx(slope[at], abs=1e-6), name
        x[at] = before
