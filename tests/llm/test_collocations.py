"""Phrase collocations against a brute-force count on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc

from siteplan.llm import collocations


def expected(rows, least, longest, percent, top):
    counts, sizes = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            own = counts.setdefault(lang, Counter())
            own.update(tuple(words[i : i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    out = []
    for lang, f in counts.items():
        kept = [p for p in f if len(p) > 1 and f[p] >= least]
        within = Counter()
        for p in kept:
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        within[p[i:j]] = max(within[p[i:j]], f[p])
        ranked = []
        for p in kept:
            if 100 * within[p] >= percent * f[p]:
                continue
            score, k = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


def test_collocations_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        words = [rng.choice(["The", "of", "é", "É", "x1", "new", "york", "city", "a b", "-"]) for _ in range(rng.randrange(1, 90))]
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", " ", ", ", ".", "\n", "\r\n"]) for w in words)
        rows.append((text.replace("new", "new york city") if i % 3 else text, rng.choice(["en", "en", "fr", None])))
    rows += [(None, "en"), ("", "de"), (" \t ", None), (rows[0][0], rows[0][1])] * 2
    table = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as a", "'x' as words", "text as w0").repartition(3)
    for least, longest, percent, top in ((10, 3, 50, 2000), (4, 4, 80, 25), (3, 2, 50, 7)):
        got = collocations.collocations(table, least, longest, percent, top).collect()
        assert sorted(map(tuple, got)) == expected(rows, least, longest, percent, top)
        assert got
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_another_hash_where_words_share_one(spark, monkeypatch):
    real = collocations._distinct_words

    def clashing(batches, seed):
        for batch in real(batches, seed):
            words = pc.max_element_wise(batch.column("word"), 2**62) if seed == 0 else batch.column("word")
            yield pa.RecordBatch.from_arrays([words, batch.column("name")], ["word", "name"])

    monkeypatch.setattr(collocations, "_distinct_words", clashing)
    seed, names = collocations._word_names(spark.createDataFrame([("a b c d e f g h i j k l",)], "text string"))
    assert seed == 1 and names.count() == 12


def test_long_texts_are_cut_between_pieces(monkeypatch):
    batch = pa.RecordBatch.from_arrays([pa.array(["fr", "en"]), pa.array(["so", "one two, three é four. five six seven " * 50])], ["lang", "text"])

    def windows():
        total = Counter()
        for out in collocations._windows([batch], 0, 3):
            for row in zip(*(c.to_pylist() for c in out.columns)):
                total[row[:-1]] += row[-1]
        return total

    whole = windows()
    monkeypatch.setattr(collocations, "_PIECE_BYTES", 100)
    assert len(list(collocations.in_pieces([batch], 100, collocations._BREAK))) > 10
    assert windows() == whole
