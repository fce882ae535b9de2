"""Fingerprints, mixing and secret scans against plain Python on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from siteplan.llm import fingerprints, mixing, secret_scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_fingerprints_estimate_similarity(spark):
    rng = random.Random(8)
    docs = [(i, " ".join(f"{i}.{int(rng.expovariate(0.03))}" for _ in range(rng.randrange(80, 300)))) for i in range(60)]
    docs += [(70, docs[3][1]), (71, None), (72, ""), (73, "é"), (-5, " \t one ")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, signature int").repartition(4)
    got = {r.doc_id: r for r in fingerprints.edited_likeness(table).collect()}
    order = sorted(got, reverse=True)
    text = {i: t or "" for i, t in docs}
    errors = []
    for doc_id, after in zip(order, order[1:] + order[:1]):
        own, half = text[doc_id], len(text[doc_id]) // 2
        edited = own[: len(own) - half] + text[after][:half]
        r = got[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        for other, near in ((edited, r.near_edited), (text[after], r.near_next)):
            a, b = Counter(WORD.findall(own)), Counter(WORD.findall(other))
            errors.append(near - (sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0))
    assert max(map(abs, errors)) < 0.3 and abs(sum(errors) / len(errors)) < 0.02
    assert got[70].fingerprint == got[3].fingerprint and got[71].fingerprint == got[72].fingerprint
    twice = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "doc_id long, text string")
    assert [(r.doc_id, r.near_next) for r in fingerprints.edited_likeness(twice).collect()] == [(1, 1.0)]
    assert fingerprints.edited_likeness(twice.limit(0)).count() == 0


def test_likeness_has_the_error_of_64_samples(spark):
    # Each pair shares 40 of 80 words: a standard error of 0.0625.
    texts = [(i, side, " ".join(f"{i}.{j}" for j in range(20 * side, 20 * side + 60))) for i in range(300) for side in (0, 1)]
    signed = fingerprints.fingerprints(spark.createDataFrame(texts, "pair long, side int, text string"), ["pair", "side"])
    a, b = (signed.where(F.col("side") == i).select("pair", F.col("signature").alias(f"s{i}")) for i in (0, 1))
    errors = [r.near - 0.5 for r in a.join(b, "pair").select(fingerprints.likeness("s0", "s1").alias("near")).collect()]
    assert len(errors) == 300 and (sum(e * e for e in errors) / 300) ** 0.5 < 0.07


def targets(sizes, weights=(5, 2, 1)):
    """Share 150% of all words by weight, cut at twice a source's size, and share the excess again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, left = {}, 1.5 * sum(sizes.values())
    while True:
        level = left / sum(w for s, w in weight.items() if s not in full) if len(full) < len(names) else 0
        over = [s for s in names if s not in full and level * weight[s] > 2 * sizes[s]]
        if not over:
            return {s: full.get(s, level * weight[s]) for s in names}
        for s in over:
            full[s] = 2.0 * sizes[s]
            left -= full[s]


def test_mix_meets_targets(spark):
    rng = random.Random(9)
    rows = []
    for i in range(500):
        source = rng.choice(["a", "a", "a", "a", "b", "é", "Z", "\U0001F600", None, "tiny"])
        rows.append((i, " ".join(f"w{j}" for j in range(rng.randrange(1, 3) if source == "tiny" else rng.randrange(0, 900))), source, "x"))
    rows += [(600, None, "a", "x"), (601, None, "empty", "x"), rows[0]]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, start string").repartition(5)
    mix = mixing.Mix(table)
    got = mix.taken().collect()
    source = {r[0]: r[2] for r in rows}
    sizes = Counter({s: 0 for s in source.values()})
    for _, text, name, _ in rows:
        sizes[name] += len(WORD.findall(text or ""))
    expected, taken = targets(sizes), Counter()
    assert len(got) == len(rows)
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]] and abs(r.target - expected[source[r.doc_id]]) < 1e-6
        assert 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
    for name, target in expected.items():
        assert abs(taken[name] - target) <= 64 + 0.02 * target, name
    again = mixing.Mix(table.repartition(3)).taken().collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))
    # As documents, the same words come out, and shards hold draws of all large sources.
    words = Counter()
    for r in mix.documents().collect():
        words[r.doc_id] += len(r.text.split())
    by_id = Counter()
    for r in got:
        by_id[r.doc_id] += r.taken
    assert +words == +by_id
    slots = mix.slots().groupBy("number").agg(F.count_distinct("block", "round").alias("kinds"), F.count("*").alias("n")).collect()
    assert all(r.kinds == r.n for r in slots)
    assert mixing.Mix(table.limit(0)).taken().count() == 0


def base_spans(text):
    found = []
    assign = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for rank, (kind, pattern, group, least) in enumerate(
        [("assign", assign, 2, 12), ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16)]
    ):
        for m in re.finditer(pattern, text, re.ASCII):
            if len(m[group]) >= least:
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return [s for _, _, s in sorted(found)]


def test_secret_spans(spark):
    # All of these credentials are made up for the test.
    rng = random.Random(10)
    chars = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = lambda n: "".join(rng.choice(chars) for _ in range(n))
    texts = [None, "", "é\U0001F600 password = 'abcdefghijkl' x", "secret: token: abcdefghijklmn", "token==aaaaaaaaaaaa, API_KEY:\"" + key(20) + "\""]
    texts += ["AKIA" + "Z" * 14 + " AKIAAKIA" + "Q" * 9 + " 0123456789abcdef0", "passwd=short passwd=0123456789abcdef0123", "ordinary words of a plain text " * 20]
    texts += [f"the configuration file of a service holds {key(32)} and ordinary_identifier_names_too" for _ in range(20)]
    texts += [" ".join(rng.choice(["token", "secret=", ":", "x" * 12, "deadbeef" * 3, "é", "="]) for _ in range(40)) for _ in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    samples = [(key(24), True) for _ in range(300)] + [(w, False) for w in "configuration service ordinary identifier names holds file plain words text".split()] * 30
    ratios = secret_scan.learn_ratios(spark.createDataFrame(samples, "sample string, random boolean"))
    got = {r.doc_id: r.secrets for r in secret_scan.find_secrets(table, ratios, 0.8).collect()}
    for i, text in enumerate(texts):
        assert [f"{s.kind}:{s.start}:{s.end}" for s in got[i] if s.kind != "random"] == base_spans(text or ""), text
    for i in range(8, 28):
        assert [(s.kind, s.end - s.start) for s in got[i]] == [("random", 32)]
    assert not got[7]
    assert secret_scan.find_secrets(table.limit(0), ratios, 0.8).count() == 0
    assert set(secret_scan.learn_ratios(spark.createDataFrame([], "sample string, random boolean"))) == {0.0}
    assert secret_scan.labelled_samples(table).where("random").count() > 0


def test_ordinary_strings_are_no_secrets(spark, tiny):
    # All of these keys are made up for the test.
    rng = random.Random(11)
    chars = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(rng.choice(chars) for _ in range(rng.choice([24, 32, 40, 64]))) for _ in range(400)]
    ordinary = [mark * n for mark in "-=_/+" for n in (20, 35, 80)] + [
        "THE-QUICK-BROWN-FOX-JUMPS", "com/2024/01/31/city-council-approves-new-budget", "2024-01-31/2024-02-29/2024-03-31", "+1-202-555-0147-202-555-0199",
        "usr/local/share/applications/settings", "AbstractTransactionManagerFactory", "MAXIMUM_NUMBER_OF_CONNECTIONS", "the_name_of_a_long_variable_here",
        "1999/12/31-2000/01/01", "20240131_20240229_report", "en/articles/2023/how-to-bake-bread", "==========Contents==========", "0123-4567-8901-2345-6789",
    ]
    models = secret_scan.learn_models(secret_scan.labelled_samples(spark.read.parquet(f"{tiny}/documents.parquet")))
    table = spark.createDataFrame(list(enumerate(keys + ordinary)), "doc_id long, text string")
    flagged = {r.doc_id for r in secret_scan.find_secrets(table, *models).collect() if any(s.kind == "random" for s in r.secrets)}
    assert [t for i, t in enumerate(ordinary, len(keys)) if i in flagged] == []
    assert len([i for i in flagged if i < len(keys)]) >= 0.97 * len(keys)
    nothing = secret_scan.learn_models(spark.createDataFrame([], "sample string, random boolean"))
    assert not any(r.secrets for r in secret_scan.find_secrets(table.where("doc_id < 5"), *nothing).collect())
