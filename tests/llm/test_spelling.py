"""Spelling variants against a brute-force search on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from siteplan.llm import spelling


def one_edit(word):
    letters = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in letters)


def expected(texts, shortest, least, times):
    n = Counter()
    for text in texts:
        n.update("".join(c.lower() if c < "\x80" else c for c in w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {w: k for w, k in n.items() if len(w) >= shortest and k >= least}
    near = {w: {x for x in one_edit(w) if x in n and x != w} for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= times * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(out)


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(4)
    words = ["aaaab", "aabaa", "Letter", "lettre", "später", "ÉCOLE", "abcdefgh", "banana", "a" * 9]
    for _ in range(150):
        word = rng.choice(words)
        at = rng.randrange(len(word))
        words.append(rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice("abé") + word[at:], word[:at] + rng.choice("abÉ") + word[at + 1 :]]))
    texts = [rng.choice([" ", "-", "\n", "1", "'"]).join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randrange(60))) for _ in range(150)]
    texts += [None, "", "12 $ ß×÷ıK", texts[3], texts[3]]
    table = spark.createDataFrame([(t, 7, "x") for t in texts], "text string, n int, form string").repartition(3)
    for shortest, least, times in ((5, 3, 2), (1, 1, 3)):
        got = sorted(map(tuple, spelling.spelling_variants(table, shortest, least, times).collect()))
        assert got == expected(texts, shortest, least, times)
        assert any(row[2] not in (row[0], row[1]) for row in got)  # some chains have several links
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_long_texts_are_cut_between_words():
    import pyarrow as pa

    text = "Größe und Länge, höhe; " * 500
    batches = list(spelling.in_pieces([pa.RecordBatch.from_arrays([pa.array(["a", text])], ["text"])], 200, spelling._GAP))
    assert len(batches) > 20
    pieces = [t for b in batches[1:] for t in b.column("text").to_pylist()]
    assert "".join(pieces) == text
    assert sum((spelling.lowered_runs(p) for p in pieces), []) == spelling.lowered_runs(text)
