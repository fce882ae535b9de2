"""Removal of passages that repeat anywhere in a corpus, found with phrase automata.

1. Every slice of documents hashes its runs of ``window`` words and learns which
   other slices hold the same ones (see ``slices``).
2. Each holder passes the text of a shared passage to the next holder, so a
   passage in a third of all documents is sent once per slice and by nobody twice.
3. Each slice compiles the passages it was given, and those that repeat inside
   it, into Aho-Corasick automata over words, and streams all its documents
   through them.  Passages enter as blocks of half a window; any occurrence of a
   whole window holds one complete block, which is then extended word by word.
   A hash that agreed by chance finds no such occurrence and removes nothing.
"""

from __future__ import annotations

from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteplan.llm.hashing import Words, cover, extended, pack_table, runs, unpack_table, word_bytes
from siteplan.llm.slices import LISTS, Slices, lists_table, received_from
from siteplan.sources.tables import materialize

#: Blocks in one automaton; more blocks make more automata, each within about 100 MB.
AUTOMATON_BLOCKS = 200_000

_LETTERS = 3

RESULT = "doc_id long, n_words long, removed array<struct<start:long,end:long>>, kept_text string"
_RESULT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("kept_text", pa.string()),
    ]
)


def remove_repeated_phrases(documents: DataFrame, window: int = 20) -> DataFrame:
    """Drop every word of a ``window``-word run that also starts earlier in the corpus.

    Earlier means a smaller doc_id, or the same document and an earlier start.
    Returns one row per document: its number of words, the removed word spans and
    the kept words joined by one space.  Words are separated by ASCII white space.
    Null texts count as empty, null ids as smallest; rows that share a doc_id count
    as earlier and later in the order of their texts.  An empty table gives an
    empty result, and columns other than doc_id and text are ignored.
    """
    slices = Slices(documents)
    if window < 2:
        raise ValueError("a window has two words at least")

    def hashes_of(docs, _lists):
        return np.unique(_window_hashes(Words(docs["text"], word_bytes()), window)[1])

    wanted = materialize(slices.exchange(hashes_of, _next_holder), "phrase-holders")
    passages = materialize(
        slices.apply(lambda _slice, docs, lists: _passages(_slice, docs, lists, window), LISTS, wanted),
        "phrases",
    )
    return slices.apply(lambda _slice, docs, lists: _without_repeats(docs, lists, window), RESULT, passages)


def repeated_phrase_digest(spark, folder: str) -> DataFrame:
    """Words kept and removed in each document of a folder's ``documents`` table."""
    found = remove_repeated_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        F.expr("aggregate(removed, 0L, (n, s) -> n + s.end - s.start)").alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
        "removed",
    )


def _window_hashes(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of 48 bits, which pack well; the automata confirm what they suggest."""
    starts, hashes = words.windows(window)
    return starts, hashes >> np.uint64(16) << np.uint64(16)


def _next_holder(hashes: np.ndarray, holders: np.ndarray):
    """Tell each slice which of its runs the next slice that holds them wants."""
    later = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    yield "wanted", holders[later], holders[later - 1], later


def _passages(number: int, docs: pa.Table, lists, window: int) -> pa.Table:
    """The text of what other slices want, one row per receiving slice."""
    words = Words(docs["text"], word_bytes())
    starts, hashes = _window_hashes(words, window)
    known, first = np.unique(hashes, return_index=True)
    out = []
    for receiver, asked in received_from(lists):
        at = np.sort(starts[first[np.searchsorted(known, asked)]])
        new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(words.owner[at], prepend=-1) != 0))
        last = np.append(new[1:], len(at)) - 1
        texts = [words.raw[a:b].tobytes() for a, b in zip(words.starts[at[new]], words.ends[at[last] + window - 1])]
        out.append((receiver, "passages", number, pack_table(pa.table({"text": pa.array(texts, pa.binary())}))))
    return lists_table(out)


class _Passages:
    """Word numbers of all passages in one row, parted by -1, with each word's own place or -1."""

    def __init__(self, hashes: np.ndarray):
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        self.own = numbers + 1
        self.words: list[np.ndarray] = []
        self.places: list[np.ndarray] = []

    def add(self, numbers: np.ndarray, owner: np.ndarray, places: np.ndarray) -> None:
        breaks = np.flatnonzero(np.diff(owner)) + 1
        self.words.append(np.append(np.insert(numbers, breaks, -1), -1))
        self.places.append(np.append(np.insert(places, breaks, -1), -1))

    def add_given(self, texts: list[pa.ChunkedArray]) -> None:
        """Passages from other slices; words that this slice's documents lack are -1 too."""
        given = Words(pa.chunked_array([c for text in texts for c in text.chunks], pa.binary()).cast(pa.large_binary()).cast(pa.large_string()), word_bytes())
        distinct, of = np.unique(given.hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(self.vocabulary, distinct), max(len(self.vocabulary) - 1, 0))
        numbers = np.where(self.vocabulary[at] == distinct, at + 1, -1)[of] if len(self.vocabulary) else np.full(len(of), -1)
        self.add(numbers, given.owner, np.full(len(numbers), -1))


def _without_repeats(docs: pa.Table, lists, window: int) -> pa.Table:
    words = Words(docs["text"], word_bytes())
    passages = _Passages(words.hashes)
    if given := [unpack_table(payload)["text"] for _, _, payload in lists]:
        passages.add_given(given)
    _add_own_repeats(words, passages, window)
    removed = np.zeros(len(words.hashes), dtype=bool)
    if passages.words:
        stream = np.insert(passages.own, np.flatnonzero(np.diff(words.owner)) + 1, 0)
        in_stream = np.flatnonzero(stream)
        found = _occurrences(stream, in_stream, np.concatenate(passages.words), np.concatenate(passages.places), window)
        removed = cover(len(stream), *found)[in_stream]
    return _kept(docs, words, removed)


def _add_own_repeats(words: Words, passages: _Passages, window: int) -> None:
    """Passages whose first and later occurrences are both in this slice."""
    starts, hashes = _window_hashes(words, window)
    _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
    at = np.sort(starts[first[counts > 1]])
    if len(at):
        new = (np.diff(at, prepend=-2) != 1) | (np.diff(words.owner[at], prepend=-1) != 0)
        begin = np.flatnonzero(new)
        lengths = at[np.append(begin[1:], len(at)) - 1] - at[begin] + window
        owner = np.repeat(np.arange(len(begin)), lengths)
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(at[begin], lengths)
        passages.add(passages.own[place], owner, place)


def _occurrences(stream, in_stream, passage, places, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Spans of the stream that repeat ``window`` words of a passage elsewhere."""
    half = window // 2
    edges = np.concatenate([[-1], np.flatnonzero(passage == -1)])
    known = edges[np.cumsum(np.concatenate([[0], passage[:-1] == -1]))] + 1  # where each word's passage begins
    blocks = np.flatnonzero((np.arange(len(passage)) - known) % half == 0)
    blocks = blocks[blocks + half <= len(passage)]
    rows = passage[blocks[:, None] + np.arange(half)]
    whole = (rows > 0).all(axis=1)
    blocks, rows = blocks[whole], rows[whole]
    if not len(blocks):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.lexsort(rows.T[::-1])
    blocks, rows = blocks[order], rows[order]
    new = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)]))
    alike = np.diff(np.append(new, len(blocks)))
    base = 1 + int(max(stream.max(), 1) ** (1 / 3))
    text = _spelled(stream, base)
    starts, ends = [], []
    for low in range(0, len(new), AUTOMATON_BLOCKS):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        own = rows[new[low : low + AUTOMATON_BLOCKS]]
        keys, size = _spelled(own.reshape(-1), base), _LETTERS * half
        for i in range(len(own)):
            automaton.add_word(keys[i * size : (i + 1) * size], low + i)
        automaton.make_automaton()
        hits = np.fromiter((x for hit in automaton.iter(text) for x in hit), np.int64).reshape(-1, 2)
        # Blocks of equal words in several passages are each tried, a bounded number of hits at a time.
        tries = np.cumsum(alike[hits[:, 1]])
        for part in np.split(hits, np.searchsorted(tries, np.arange(1 << 20, tries[-1] if len(tries) else 0, 1 << 20))):
            times = alike[part[:, 1]]
            at = np.repeat(part[:, 0] // _LETTERS - half + 1, times)
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            block = blocks[np.repeat(new[part[:, 1]], times) + nth]
            home = places[block]
            elsewhere = (home < 0) | (in_stream[home] != at)
            at, block = at[elsewhere], block[elsewhere]
            before, after = extended(stream, passage, at, block, half, window)
            long = before + half + after >= window
            starts.append((at - before)[long])
            ends.append((at + half + after)[long])
    return np.concatenate(starts), np.concatenate(ends)


def _spelled(numbers: np.ndarray, base: int) -> str:
    """Each word number as letters, from another alphabet for each place, so that no match begins inside a word.

    An automaton looks for a node's children one by one, so few letters search faster than many words.
    """
    places = [numbers // base**i % base + 256 + i * base for i in range(_LETTERS)]
    return np.stack(places, axis=1).astype("<u4").tobytes().decode("utf-32-le")


def _kept(docs: pa.Table, words: Words, removed: np.ndarray) -> pa.Table:
    raw, kept, spans = words.raw.tobytes(), [], []
    begins, stops = runs(removed, words.first[:-1][words.first[:-1] < len(removed)])
    of = np.searchsorted(begins, words.first)
    for i in range(docs.num_rows):
        own = raw[words.offsets[i] : words.offsets[i + 1]].split()
        a, b = words.first[i], words.first[i + 1]
        if of[i] < of[i + 1]:
            own = compress(own, (~removed[a:b]).tolist())
        kept.append(b" ".join(own).decode())
        spans.append([{"start": x - a, "end": y - a} for x, y in zip(begins[of[i] : of[i + 1]].tolist(), stops[of[i] : of[i + 1]].tolist())])
    return pa.table([docs["doc_id"], np.diff(words.first), spans, kept], names=_RESULT.names).cast(_RESULT)
