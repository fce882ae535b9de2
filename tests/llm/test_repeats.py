"""Repeated passages and byte strings against brute force over small made-up corpora."""

from __future__ import annotations

import hashlib
import random

from siteplan.llm import repeated_bytes, repeated_lines, repeated_phrases


def corpus(seed: int):
    """Made-up documents with copies, edits, shared passages, odd spaces and repeated rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "bé", "ccc", "dd", "eeee", "ß"]) + str(rng.randrange(30))
    passages = [[word() for _ in range(rng.randrange(8, 40))] for _ in range(6)]
    docs = []
    for i in range(60):
        parts = []
        for _ in range(rng.randrange(0, 5)):
            parts += rng.choice(passages) if rng.random() < 0.5 else [word() for _ in range(rng.randrange(1, 25))]
        docs.append((i * 3, rng.choice([" ", "\n", " \t "]).join(parts)))
    docs += [(500 + i, docs[rng.randrange(60)][1]) for i in range(8)]
    docs += [(600, None), (601, ""), (602, "x " * 100), (603, " ".join(["long"] * 60))]
    rng.shuffle(docs)
    return docs


def brute_words(docs, window):
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc_id] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def brute_bytes(docs, length):
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        raw = (text or "").encode()
        own = [raw[i : i + length] for i in range(len(raw) - length + 1)]
        gone = {j for i, s in enumerate(own) if s in seen for j in range(i, i + length)}
        seen.update(own)
        spans = sum(1 for i in gone if i - 1 not in gone)
        kept = bytes(b for i, b in enumerate(raw) if i not in gone)
        out[doc_id] = (len(raw), len(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def write(spark, docs, folder):
    rows = [(i, t, "clash", "x") for i, t in docs]
    df = spark.createDataFrame(rows, "doc_id long, text string, slice string, payload string")
    df.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def small_slices(monkeypatch, size=2000):
    from siteplan.llm import slices

    init = slices.Slices.__init__
    monkeypatch.setattr(slices.Slices, "__init__", lambda self, docs, *_: init(self, docs, size))


def test_repeated_phrases_match_brute_force(spark, tmp_path, monkeypatch):
    small_slices(monkeypatch)
    for seed in (1, 2):
        docs = corpus(seed)
        got = repeated_phrases.repeated_phrase_digest(spark, write(spark, docs, tmp_path / str(seed))).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == brute_words(docs, 20)


def test_repeated_bytes_match_brute_force(spark, tmp_path, monkeypatch):
    small_slices(monkeypatch)
    for seed in (3, 4):
        docs = corpus(seed)
        got = repeated_bytes.repeated_byte_digest(spark, write(spark, docs, tmp_path / str(seed))).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == brute_bytes(docs, 50)


def test_empty_tables_and_repeated_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_phrases.remove_repeated_phrases(empty).count() == 0
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0
    text = " ".join(map(str, range(40)))
    twice = spark.createDataFrame([(1, text), (1, text), (None, None)], "doc_id long, text string")
    kept = repeated_phrases.remove_repeated_phrases(twice).collect()
    assert sorted(len(r.kept_text) for r in kept) == [0, 0, len(text)]
    assert sorted(len(r.removed) for r in repeated_bytes.remove_repeated_bytes(twice).collect()) == [0, 0, 0]


def test_later_copies_of_several_lines_go_whole(spark, monkeypatch):
    small_slices(monkeypatch)
    rng = random.Random(5)
    texts = ["\n".join(f"line {rng.randrange(10**9)}" for _ in range(2 + i % 11)) for i in range(150)]
    docs = list(enumerate(texts + texts)) + [(900, "alone"), (901, "alone"), (902, None), (903, "")]
    got = {r.doc_id: r for r in repeated_lines.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [got[i].kept_text for i in range(150)] == texts
    assert {got[i].kept_text for i in range(150, 300)} == {""}
    assert [got[i].kept_text for i in range(900, 904)] == ["alone", "alone", "", ""]


def test_chunks_have_enough_lines_and_leave_none_out():
    import pyarrow as pa

    rng = random.Random(6)
    texts = ["\n".join(str(rng.randrange(50)) for _ in range(rng.randrange(40))) for _ in range(200)]
    for mean, least in ((4, 2), (2, 2), (8, 3), (1, 1)):
        chunks = repeated_lines._Chunks(pa.table({"doc_id": range(200), "text": texts}), mean, least)
        assert min(chunks.last - chunks.first) >= least
        assert sum(chunks.last - chunks.first) == sum(n for n in (len(t.split()) for t in texts) if n >= least)
        # A text is cut alike whatever stands before and after it.
        alone = [repeated_lines._Chunks(pa.table({"doc_id": [0], "text": [t]}), mean, least) for t in texts]
        assert [h for c in alone for h in c.hashes] == list(chunks.hashes)


def test_copies_with_and_without_empty_lines_are_found_in_later_slices(spark, monkeypatch):
    small_slices(monkeypatch, 3)  # one document each
    docs = list(enumerate(["a\nb", "a\n\nb", "a\nb", "a\n\nb", "a\n\n\nb"]))
    got = repeated_lines.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [r.kept_text for r in sorted(got)] == ["a\nb", "a\n\nb", "", "", "a\n\n\nb"]
