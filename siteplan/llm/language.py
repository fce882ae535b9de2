"""The language of a text, by interpolated Kneser-Ney character models.

A model is learned for each language from a bounded sample of labelled documents.
The n-grams of all languages stand in one ascending array of hashes per length,
with each language's smoothed log-probability beside them, so a character costs
one search, and one more for each length at which its n-gram is unknown.
A text gets the language with the lowest cross-entropy per character.  It is
rejected if that is far above what documents of the language show when their own
model hasn't seen them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siteplan.llm.hashing import in_pieces, scramble

#: Labelled documents a language learns from.
SAMPLE_DOCUMENTS = 400
#: A language with fewer learns from all of them, and none is set aside to measure what is usual.
FEW_DOCUMENTS = 10
ORDER = 5
#: Standard deviations above the usual cross-entropy at which a text is rejected.
REJECTED_AT = 8.0
#: Characters that are scored at once.
_STEP = 1 << 19
_letters: list[np.ndarray] = []

_ADDED = {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}


def predict_language(documents: DataFrame, labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to every document.

    ``labelled`` has doc_id, text and lang.  Each language learns from at most
    ``sample_documents`` whole texts, chosen by a hash of doc_id; rows without a text
    or language are left out.  Texts that are null or have no letter get ``und``, a
    score of 0 and are rejected, and so is everything if nothing is labelled.
    Input columns of the new names are replaced.
    """
    spark = documents.sparkSession
    usable = labelled.where("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_documents)
    # Bounded: so many ids for each language.
    sample = usable.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").select("doc_id", "lang", "text").toPandas()
    sample = sample.sort_values(["lang", "doc_id"]).groupby("lang").head(sample_documents)
    texts = {lang: [text for text in own["text"] if _has_letter(text)] for lang, own in sample.groupby("lang")}
    model = spark.sparkContext.broadcast(LanguageModel({k: v for k, v in texts.items() if v}))
    kept = [f for f in documents.schema.fields if f.name not in _ADDED]
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())]
    return documents.select(*(F.col(f"`{f.name}`") for f in kept)).mapInArrow(lambda batches: _predicted(batches, model), T.StructType(kept + added))


def learnable(documents: DataFrame) -> DataFrame:
    """The documents that a model may learn from: all but a fixed quarter, held out by a checksum of doc_id."""
    return documents.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2)


def language_report(spark, folder: str) -> DataFrame:
    """Predicted language of every document of a folder's ``documents`` table; a quarter is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return predict_language(docs.select("doc_id", "text"), learnable(docs)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _symbols(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters with single spaces for all else; each text after ORDER spaces.

    Returns the code points of all texts, where each begins, and its number of letters.
    """
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    lower = [(text or "").lower() for text in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le"), "<u4")
    ends = np.concatenate([[0], np.cumsum([len(text) for text in lower])]).astype(np.int64)
    letter = _letters[0][codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # one space after each word
    kept[ends[:-1][ends[:-1] < len(kept)]] = letter[ends[:-1][ends[:-1] < len(kept)]]
    size = np.concatenate([[0], np.cumsum(kept)])[ends]
    number = np.diff(np.concatenate([[0], np.cumsum(letter)])[ends])
    codes = np.where(letter, codes, 32)[kept].astype(np.uint64)
    padded = np.insert(codes, np.repeat(size[:-1], ORDER), 32)
    return padded, size + ORDER * np.arange(len(ends)), number


def _in_steps(texts: list[str | None]):
    """All texts in lists of pieces with at most ``_STEP`` characters together, and whose pieces they are."""
    docs, pieces, size = [], [], 0
    for doc, text in enumerate(texts):
        for at in range(0, len(text or ""), _STEP):
            piece = text[at : at + _STEP]
            if pieces and size + len(piece) > _STEP:
                yield docs, pieces
                docs, pieces, size = [], [], 0
            docs.append(doc)
            pieces.append(piece)
            size += len(piece)
    if pieces:
        yield docs, pieces


def _grams(codes: np.ndarray, length: int, ends: np.ndarray | slice) -> np.ndarray:
    """Hashes of the n-grams that end at the given places, which have ORDER characters before them."""
    at = (lambda back: codes[ends.start - back : ends.stop - back]) if isinstance(ends, slice) else (lambda back: codes[ends - back])
    value = at(length - 1) + np.uint64(length) if length else np.zeros(len(at(0)), dtype=np.uint64)
    for back in range(length - 2, -1, -1):
        value = value * np.uint64(0x9E3779B97F4A7C15) + at(back)
    return scramble(value)


def _found(values: np.ndarray, ascending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in an ascending list, and whether it does."""
    if not len(ascending):
        return np.zeros(len(values), np.int64), np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)
    return at, ascending[at] == values


class LanguageModel:
    """Kneser-Ney models of several languages over shared arrays of n-gram hashes."""

    def __init__(self, texts: dict, alphabet: int = 0):
        """``texts`` has those of each language.  With an ``alphabet`` size given, the models only measure and can't reject."""
        self.languages = sorted(texts)
        counted = []
        for lang in self.languages:
            own = texts[lang]
            counted.append(self._count([t for i, t in enumerate(own) if i % 5 or len(own) < FEW_DOCUMENTS]))
        self.alphabet = alphabet or 1 + max((len(grams[1][0]) for grams in counted), default=0)
        self._merge(counted)
        if not alphabet:
            self._calibrate(texts)

    def _count(self, texts: list[str]):
        """By length: n-grams, their counts, contexts and endings; below ORDER, counts are of distinct n-grams one longer."""
        codes, starts, _ = _symbols(texts)
        real = np.ones(len(codes), dtype=bool)
        real[starts[:-1, None] + np.arange(ORDER)] = False  # the spaces before each text
        at = np.flatnonzero(real)
        out, times = {}, np.ones(len(at), dtype=np.int64)
        for length in range(ORDER, 0, -1):
            keys, first, of = np.unique(_grams(codes, length, at), return_index=True, return_inverse=True)
            counts = np.bincount(of, weights=times, minlength=len(keys))
            at = at[first]
            out[length] = keys, counts, _grams(codes, length - 1, at - 1), _grams(codes, length - 1, at)
            times = np.ones(len(at), dtype=np.int64)
        return out

    def _merge(self, counted) -> None:
        """Smoothed log-probabilities of every n-gram that any language has, in all of them."""
        count = len(self.languages)
        uniform = np.full((1, count), -np.log(self.alphabet or 1))
        self.keys, self.logs = [np.zeros(1, np.uint64)], [uniform]
        self.contexts, self.backoff = [np.zeros(0, np.uint64)], [np.zeros((0, count))]
        for length in range(1, ORDER + 1):
            keys, first = np.unique(np.concatenate([np.zeros(0, np.uint64), *(c[length][0] for c in counted)]), return_index=True)
            context = np.concatenate([np.zeros(0, np.uint64), *(c[length][2] for c in counted)])[first]
            ending = np.concatenate([np.zeros(0, np.uint64), *(c[length][3] for c in counted)])[first]
            known, of = np.unique(context, return_inverse=True)
            lower = np.exp(self._known(length - 1, ending))
            chance, weight = np.zeros((len(keys), count)), np.ones((len(known), count))
            for i, own in enumerate(counted):
                grams, times, before, _ = own[length]
                once, twice = (times == 1).sum(), (times == 2).sum()
                discount = once / max(once + 2 * twice, 1) if once else 0.5
                place = np.searchsorted(known, before)
                total = np.bincount(place, weights=times, minlength=len(known))
                kinds = np.bincount(place, minlength=len(known))
                seen = total > 0
                weight[seen, i] = discount * kinds[seen] / total[seen]
                chance[np.searchsorted(keys, grams), i] = np.maximum(times - discount, 0) / total[place]
            self.keys.append(keys)
            self.logs.append(np.log(chance + weight[of] * lower))
            self.contexts.append(known)
            self.backoff.append(np.log(weight))

    def _known(self, length: int, grams: np.ndarray) -> np.ndarray:
        return self.logs[length][np.searchsorted(self.keys[length], grams)] if length else np.repeat(self.logs[0], len(grams), axis=0)

    def _log_chances(self, codes: np.ndarray) -> np.ndarray:
        """Log-probability of each character after the first ORDER, by language."""
        places = slice(ORDER, len(codes))
        at, found = _found(_grams(codes, ORDER, places), self.keys[ORDER])
        out = self.logs[ORDER][at]
        left = np.flatnonzero(~found)
        out[left] = 0
        for length in range(ORDER - 1, -1, -1):
            context, known = _found(_grams(codes, length, left + ORDER - 1), self.contexts[length + 1])
            out[left[known]] += self.backoff[length + 1][context[known]]
            at, found = _found(_grams(codes, length, left + ORDER), self.keys[length])
            if not length:
                found[:], at[:] = True, 0
            out[left[found]] += self.logs[length][at[found]]
            left = left[~found]
        return out

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy of each text per character, by language, and its number of letters.

        Memory stays the same however long a text is: it is scored in pieces of ``_STEP``
        characters, each of which begins afresh.
        """
        sums, sizes, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for docs, pieces in _in_steps(texts):
            codes, starts, own_letters = _symbols(pieces)
            logs = self._log_chances(codes)
            for i, doc in enumerate(docs):
                sums[doc] -= logs[starts[i] : starts[i + 1] - ORDER].sum(axis=0)
            np.add.at(sizes, docs, np.diff(starts) - ORDER)
            np.add.at(letters, docs, own_letters)
        return sums / np.maximum(sizes, 1)[:, None], letters

    def _calibrate(self, texts: dict[str, list[str]]) -> None:
        """What documents that the models haven't learned from show: mean, spread, and spread per letter."""
        self.usual = np.zeros((3, len(self.languages)))
        few = np.array([len(texts[lang]) < FEW_DOCUMENTS for lang in self.languages], dtype=bool)
        for i, lang in enumerate(self.languages):
            own = self._unseen_few(texts, lang) if few[i] else self.entropies(texts[lang][::5])[0][:, i]
            middle = np.median(own)
            self.usual[:, i] = middle, 1.4826 * np.median(np.abs(own - middle)) + 0.02, 2.0
        if few.any() and not few.all():  # a few values can lie close together by chance
            self.usual[1, few] = np.maximum(self.usual[1, few], np.median(self.usual[1, ~few]))

    def _unseen_few(self, texts: dict[str, list[str]], lang: str) -> np.ndarray:
        """Cross-entropies to expect of new documents in a language with few.

        Each document is measured by a model of the others.  A single one tells how well
        its first half predicts the second; other languages, learned from as
        much text, tell how much worse a new document is predicted than that.
        """
        own = list(dict.fromkeys(texts[lang]))
        if len(own) > 1:
            return self._measured([own[:i] + own[i + 1 :] for i in range(len(own))], own)
        size, learned, new = len(own[0]), [], []
        parted = lambda text: _has_letter(text[: size // 2]) and _has_letter(text[size // 2 :])
        known = sorted((other for other in texts if other != lang), key=lambda other: (-len(texts[other]), other))
        for other in known[:5]:
            distinct = list(dict.fromkeys(texts[other][:20]))
            for i in range(min(len(distinct), 5) if len(distinct) > 1 else 0):
                text = " ".join(distinct[i + 1 :] + distinct[:i])[:size]
                if parted(text):
                    learned.append(text)
                    new.append(distinct[i])
        if not new or not parted(own[0]):
            return np.log([self.alphabet])  # no better than guessing
        halves = lambda whole: self._measured([[text[: size // 2]] for text in whole], [text[size // 2 :] for text in whole])
        return halves(own) * self._measured([[text] for text in learned], new) / halves(learned)

    def _measured(self, learned: list[list[str]], new: list[str]) -> np.ndarray:
        """Cross-entropy of each new text by a model of the texts at its place."""
        return LanguageModel(dict(enumerate(learned)), self.alphabet).entropies(new)[0].diagonal()

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
        values, letters = self.entropies(texts)
        best = values.argmin(axis=1)
        least = values[np.arange(len(best)), best]
        # Certainty as of a text of 20 characters at most: longer ones would all have 1.
        weight = np.exp((least[:, None] - values) * np.minimum(letters, 20)[:, None])
        mean, spread, by_letter = self.usual[:, best]
        far = least > mean + REJECTED_AT * spread + by_letter * REJECTED_AT / 2 / np.sqrt(np.maximum(letters, 1))
        none = letters == 0
        names = ["und" if gone else self.languages[i] for i, gone in zip(best, none)]
        return names, np.where(none, 0.0, 1 / weight.sum(axis=1)), far | none


def _predicted(batches, model):
    for batch in in_pieces(batches):
        new = model.value.predict(batch.column("text").to_pylist())
        kept = [name for name in batch.schema.names if name not in _ADDED]
        columns = [batch.column(name) for name in kept] + [pa.array(x, t) for x, t in zip(new, _ADDED.values())]
        yield pa.RecordBatch.from_arrays(columns, names=kept + list(_ADDED))
