"""Vectorised hashing of words and byte spans over whole batches of documents.

Everything here works on the raw UTF-8 buffer of an Arrow string column, so a
task hashes millions of words without a Python loop over them.  Hashes are equal
for equal content in every process; callers that need certainty compare content.
"""

from __future__ import annotations

import io
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240117)).integers(1, 2**64, 256, dtype=np.uint64)
_KEPT_POWERS = 1 << 20
_powers: dict[int, np.ndarray] = {}


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, ascending.  Sorting takes less time and memory than the hash table of ``np.unique``."""
    ordered = np.sort(values)
    return ordered[np.diff(ordered, prepend=~ordered[:1]) != 0]


def _power_table(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        table = np.full(max(n, 1), base, dtype=np.uint64)
        table[0] = 1
        known = np.cumprod(table, dtype=np.uint64)
        if n <= _KEPT_POWERS:  # workers outlive their task, and longer tables are soon made
            _powers[base] = known
    return known[:n]


class SpanHasher:
    """Hashes of any spans of one value sequence, each in constant time."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.sums = np.zeros(self.size + 1, dtype=np.uint64)
        np.cumsum(values * _power_table(_BASE, self.size), out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = self.sums[ends] - self.sums[starts]
        return scramble(raw * _power_table(_INVERSE, self.size + 1)[starts] + (ends - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """The hash of every run of ``length`` values, by start."""
        count = max(self.size - length + 1, 0)
        raw = self.sums[length : length + count] - self.sums[:count]
        return scramble(raw * _power_table(_INVERSE, self.size + 1)[:count] + np.uint64(length))


def utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """One byte array with all texts (null: empty), and where each begins and ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def in_pieces(batches, size: int = 4 << 20, cut: re.Pattern | None = None):
    """The same rows in batches of about ``size`` bytes, one row at least: a task's arrays stay that small.

    With ``cut``, a longer text comes as several rows, cut behind matches of that pattern.
    """
    for batch in batches:
        offsets = utf8_buffer(batch.column("text"))[1]
        at = 0
        while at < batch.num_rows:
            end = max(int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1, at + 1)
            piece = batch.slice(at, end - at)
            if cut and offsets[end] - offsets[at] > size:
                yield from _cut_text(piece, size, cut)
            else:
                yield piece
            at = end


def _cut_text(row: pa.RecordBatch, size: int, cut: re.Pattern):
    place = row.schema.get_field_index("text")
    text = row.column(place)[0].as_py()
    at = 0
    while at < len(text):
        found = cut.search(text, at + size)
        end = found.end() if found else len(text)
        yield row.set_column(place, "text", pa.array([text[at:end]]))
        at = end


class Words:
    """The words of a batch of texts: where they lie, whose they are and their hashes."""

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, is_word_byte: np.ndarray, lower_ascii: bool = False, byte_values: np.ndarray | None = None
    ):
        self.raw, self.offsets = utf8_buffer(texts)
        inside = is_word_byte[self.raw]
        edge = np.zeros(len(self.raw) + 1, dtype=bool)
        edge[self.offsets] = True
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1 : len(inside)]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:] | edge[1 : len(inside)]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.offsets)  # of each text, and the end
        if lower_ascii:
            self.raw = np.where((self.raw >= 65) & (self.raw <= 90), self.raw + np.uint8(32), self.raw)
        values = _BYTE_VALUES if byte_values is None else byte_values
        self.hashes = SpanHasher(values[self.raw]).spans(self.starts, self.ends)
        self.owner = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.first))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``length`` words that lies in one text."""
        hashes = SpanHasher(self.hashes).windows(length)
        starts = np.flatnonzero(self.owner[: len(hashes)] == self.owner[length - 1 :][: len(hashes)])
        return starts, hashes[starts]


def byte_hasher(raw: np.ndarray) -> SpanHasher:
    return SpanHasher(_BYTE_VALUES[raw])


def word_bytes(separators: bytes = SPACES) -> np.ndarray:
    """A table that is true for bytes of words: all but the separators."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` values, by start."""
    count = max(len(values) - width + 1, 0)
    least, covered = values, 1
    while covered * 2 <= width:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    return np.minimum(least[:count], least[width - covered :][:count])


def cover(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A mask of the positions that any of the spans covers."""
    change = np.zeros(size + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def runs(mask: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of true values as starts and ends; none crosses a position in ``breaks``."""
    edge = np.zeros(len(mask) + 1, dtype=bool)
    edge[breaks] = True
    begins, stops = mask.copy(), mask.copy()
    begins[1:] &= ~mask[:-1] | edge[1 : len(mask)]
    stops[:-1] &= ~mask[1:] | edge[1 : len(mask)]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def extended(stream, passage, at, block, half: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """How far matches of ``half`` values go on to the left and right, as far as a window may reach.

    ``at`` and ``block`` are the places of each match in the two sequences.
    """
    before, after = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    going_left, going_right = np.ones(len(at), bool), np.ones(len(at), bool)
    for step in range(1, window - half + 1):
        s, p = at - step, block - step
        going_left &= (s >= 0) & (p >= 0) & (stream[np.maximum(s, 0)] == passage[np.maximum(p, 0)])
        before += going_left
        s, p = at + half + step - 1, block + half + step - 1
        inside = (s < len(stream)) & (p < len(passage))
        going_right &= inside & (stream[np.where(inside, s, 0)] == passage[np.where(inside, p, 0)])
        after += going_right
    return before, after


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending 64-bit values as compressed differences."""
    gaps = np.diff(values, prepend=np.uint64(0)).astype("<u8")
    return zstandard.ZstdCompressor(level=1).compress(gaps.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack_sorted(payload: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(payload), np.uint8)
    gaps = np.ascontiguousarray(planes.reshape(8, -1).T).reshape(-1).view("<u8")
    return np.cumsum(gaps, dtype=np.uint64)


def pack_table(table: pa.Table) -> bytes:
    sink = io.BytesIO()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue()


def unpack_table(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(payload).read_all()
