"""Near copies, benchmark passages and repeated lines against brute force on made-up texts."""

from __future__ import annotations

import random
import re

import xxhash

from siteplan.llm import decontaminate, near_copies, repeated_lines
from siteplan.operators import components
from tests.llm.test_repeats import small_slices


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copy_groups_match_brute_force(spark):
    rng = random.Random(5)
    docs = []
    for i in range(40):
        words = [rng.choice("aé BC d9 Xx".split()) + str(rng.randrange(50)) for _ in range(rng.randrange(150, 400))]
        for _ in range(rng.randrange(1, 6)):
            docs.append(" ".join(words))
            words[rng.randrange(len(words))] = "edit"
    docs += [None, "", "One", "one", "two words", "\x0b\t"]
    rows = list(enumerate(docs, 10))
    prints = {i: fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            best = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
            changed |= best < group[i]
            group[i] = min(best, group[i])
    got = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == group
    assert len(set(group.values())) < len(group)
    assert near_copies.near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_links_and_groups_are_found_without_broadcasts(spark, monkeypatch):
    """Small files can hold many links: no table of links or of fingerprints may have to fit into one process."""
    ran = []

    def plan_noted(df, label):
        rows = df.collect()
        ran.append(df._jdf.queryExecution().executedPlan().toString())
        return spark.createDataFrame(rows, df.schema)

    monkeypatch.setattr(components, "materialize", plan_noted)
    nodes = spark.createDataFrame([(i, i // 3 * 0x0123456789ABCD ^ 1 << i % 3) for i in range(30)], "node long, fingerprint long")
    groups = components.connected(near_copies.links(nodes, 2, 8)).collect()
    assert {r.node: r.component_id for r in groups if r.node != r.component_id} == {i: i // 3 * 3 for i in range(30) if i % 3}
    assert len(ran) > 2 and not [plan for plan in ran if "Broadcast" in plan]


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def leaks(text, items, window=10):
    lower = lambda s: WORD.findall("".join(c.lower() if c < "\x80" else c for c in s or ""))
    words, hit, names = lower(text), set(), set()
    for name, item in items:
        own = lower(item)
        size = min(window, len(own))
        grams = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in grams:
                hit.update(range(i, i + size))
                names.add(name)
    return len(words), len(hit), sorted(str(n) for n in names if n is not None)


def test_benchmark_text_matches_brute_force(spark):
    rng = random.Random(6)
    word = lambda: rng.choice(["Aa", "bé", "c1", "É"]) + str(rng.randrange(12))
    items = [(i, rng.choice([" ", ", ", "-"]).join(word() for _ in range(rng.choice([1, 2, 4, 9, 10, 11, 30])))) for i in range(30)]
    items += [(3, items[7][1]), (99, None), (98, ""), (None, "named by nobody at all")]
    docs = []
    for i in range(80):
        parts = [word() for _ in range(rng.randrange(0, 60))]
        for _ in range(rng.randrange(3)):
            own = (rng.choice(items[:30])[1]).split(" ")
            at, cut = rng.randrange(len(parts) + 1), rng.randrange(len(own))
            parts[at:at] = own[cut:]
        docs.append((i, " ".join(parts).upper() if i % 7 == 0 else " ".join(parts), "clash"))
    docs += [(200, None, "x"), (201, "", "x"), (200, None, "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, hits string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for part_bytes in (1 << 20, 700):
        got = decontaminate.find_benchmark_text(table, bench, part_bytes=part_bytes).collect()
        assert len(got) == len(docs)
        for r in got:
            assert (r.n_words, sum(s.end - s.start for s in r.hits), r["items"]) == leaks(r.text, items)


def test_repeated_chunks_of_lines(spark, monkeypatch):
    small_slices(monkeypatch, 500)
    rng = random.Random(7)
    line = lambda: f"line é {rng.randrange(10**6)}"
    shared = [line() for _ in range(40)]
    docs = [(i, "\n".join([line(), *shared[:: 1 if i % 2 else -1], line()])) for i in range(12)]
    docs += [(50, None), (51, ""), (52, "\n\n"), (53, docs[0][1]), (54, "one line\n" * 6)]
    got = {r.doc_id: r for r in repeated_lines.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert len(got) == len(docs) and not got[0].removed and not got[52].removed and got[52].kept_text == "\n\n"
    for doc_id, text in docs:
        lines = [x for x in (text or "").split("\n") if x]
        gone = {i for s in got[doc_id].removed for i in range(s.start, s.end)}
        assert got[doc_id].n_lines == len(lines)
        assert [x for x in got[doc_id].kept_text.split("\n") if x] == [x for i, x in enumerate(lines) if i not in gone]
        assert all(s.end - s.start > 1 for s in got[doc_id].removed)
        earlier = "".join(f"\n{t}\n" for d, t in docs if d <= doc_id and t)
        assert all(earlier.count("\n".join(lines[s.start : s.end])) > 1 for s in got[doc_id].removed)
    assert sum(s.end - s.start for s in got[3].removed) > 25  # most of the shared passage, though not its edges
    assert sum(s.end - s.start for s in got[53].removed) > 25
