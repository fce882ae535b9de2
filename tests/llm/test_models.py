"""Token files and language models: exact round trips and accuracy on texts that weren't learned."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siteplan.llm import language, token_files


def test_blocks_round_trip():
    rng = np.random.default_rng(11)
    cases = [np.zeros(0), np.array([7]), np.full(1000, 2**32 - 1), np.arange(1500), rng.integers(0, 50_000, 5000)]
    cases.append(np.where(rng.random(3000) < 0.02, rng.integers(0, 2**32, 3000), rng.integers(100, 130, 3000)))
    for ids in cases:
        payload = token_files.pack_ids(ids.astype(np.uint32))
        assert (token_files.unpack_ids(payload) == ids).all()
    assert len(payload) < 3000 * 1.2  # few outliers don't widen the rest


@pytest.mark.parametrize("by_word", [True, False])
def test_token_files_hold_all_ids(spark, tmp_path, by_word, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "PART_BYTES", 2000)
    rng = random.Random(12)
    words = ["It's", "<|endoftext|>", "naïve", "é", "́x", "co-op", "x" * 300, "1234", "日本語", "a b", "\x1c", "don't!"]
    docs = [(i * 7 % 101, rng.choice([" ", "\n\n", "\t"]).join(rng.choices(words, k=rng.randrange(60)))) for i in range(80)]
    docs += [(200, None), (201, ""), (202, " "), (202, " ")]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, part int").repartition(3)
    path = str(tmp_path / "ids")
    token_files.write_token_files(table, path, file, end_id=1, by_word=by_word)
    got = sorted((r.doc_id, r.start, token_files.unpack_ids(r.payload).tolist()) for r in token_files.read_token_files(spark, path).collect())
    tokenizer, start = Tokenizer.from_file(file), 0
    for (doc_id, begin, ids), (want, text) in zip(got, sorted(docs, key=lambda d: d[0]), strict=True):
        assert (doc_id, begin, ids) == (want, start, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        start += len(ids)


def test_words_are_encoded_by_their_pieces():
    """Words of known pieces need no call of the tokenizer, and get its ids."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = token_files._WordEncoder(tokenizer)
    signs = ["'", "'S", "'ll", "Don", "été", "ÀÉ", "ß", "12", "_", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "!?", "re", "÷", "²", "µ", "ﬁ", "İ", "日", "́"]
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices(signs, k=rng.randrange(1, 6))) for _ in range(40)) for _ in range(200)]
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    encoder.tokenizer = None
    assert encoder.encode(pa.array(["don'12!?", None, ""]))[0].tolist() == tokenizer.encode("don'12!?").ids


def test_encoded_texts_are_not_kept():
    """When a task asks for the next texts, the arrays of those before are gone."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = pa.record_batch({"doc_id": [1, 2], "text": ["many short words " * 20_000] * 2})
    in_use = []

    def batches():
        for _ in range(3):
            in_use.append(pa.total_allocated_bytes())
            yield texts

    for encoded in token_files._encoded(batches(), file, 1, True, np.array([5])):
        del encoded
    assert max(in_use) - in_use[0] < 50_000


def test_token_file_report(spark):
    table = spark.createDataFrame([(2, "b"), (1, None)], "doc_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = {r.doc_id: tuple(r)[1:] for r in token_files.encode_documents(table, file).collect()}
    assert got[1] == (0, 1, zlib.crc32(b"\1\0\0\0")) and got[2][:2] == (1, 2)
    assert token_files.encode_documents(table.limit(0), file).count() == 0


def test_language_of_held_out_documents(spark, small):
    got = language.language_report(spark, small).join(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = got.where("held_out").collect()
    assert len(rows) > 200
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.98
    assert np.mean([r.rejected for r in rows]) < 0.01
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_have_no_language(spark, small):
    learned = spark.read.parquet(f"{small}/documents.parquet").limit(200)
    noise = "".join(chr(random.Random(i).randrange(0x4E00, 0x9000)) for i in range(500))  # not a text in any language
    odd = [(1, None), (2, ""), (3, "123 -- 456"), (4, noise), (4, noise)]
    table = spark.createDataFrame(odd, "doc_id long, text string").withColumn("score", F.lit("clash"))
    got = sorted((r.doc_id, r.lang_pred == "und", r.rejected) for r in language.predict_language(table, learned).collect())
    assert got == [(1, True, True), (2, True, True), (3, True, True), (4, False, True), (4, False, True)]
    nothing = language.predict_language(table, learned.limit(0)).collect()
    assert {(r.lang_pred, r.score, r.rejected) for r in nothing} == {("und", 0.0, True)}
    assert language.predict_language(table.limit(0), learned).count() == 0


def test_long_texts_are_scored_in_pieces(monkeypatch):
    model = language.LanguageModel({"en": ["the cat sat on the mat and the dog lay by the door"] * 6, "de": ["der hund lag vor der tür und die katze auf der matte"] * 6})
    texts = ["the dog sat by the mat " * 40, None, "", "die katze lag vor der tür " * 30]
    whole, letters = model.entropies(texts)
    monkeypatch.setattr(language, "_STEP", 230)
    parts, same = model.entropies(texts)
    assert letters.tolist() == same.tolist() and abs(whole - parts).max() < 0.2
    assert parts[0].argmin() == 1 and parts[3].argmin() == 0


def test_languages_with_few_documents_accept_new_ones(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").where("text is not null").select("lang", "text").orderBy("doc_id").collect()
    texts = {}
    for r in rows:
        texts.setdefault(r.lang, []).append(r.text)
    rng = random.Random(14)
    noise = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz   ", k=600)) for _ in range(5)]  # not a text in any language
    for few in (1, 2, 4, 6):
        model = language.LanguageModel({lang: own[: few if lang == "fr" else 60] for lang, own in texts.items()})
        names, _, rejected = model.predict(texts["fr"][60:])
        assert np.mean([name == "fr" for name in names]) > 0.95 and np.mean(rejected) < 0.05, few
        assert model.predict(noise)[2].all()


def test_single_short_texts_can_be_learned():
    for texts in ({"en": ["a"]}, {"en": ["a 12345"], "de": ["der hund"] * 3}, {"en": ["a"], "de": ["b 1", "1 c", "d"]}):
        model = language.LanguageModel(texts)
        assert np.isfinite(model.usual).all() and model.usual[0].min() > 0
        assert model.predict([None, "a"])[2].tolist() == [True, False]
