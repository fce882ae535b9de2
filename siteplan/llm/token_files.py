"""Token ids of a corpus as compact binary files, and how to read them back.

Each document's ids are cut into blocks.  A block stores its least id once and the
rest as differences of a few bits each, a width that most of them fit; the ones
that don't fit are patched in from a list of exceptions.  An index of block
starts leads every payload, so one block can be read without those before it.

A payload is little-endian: number of ids and of blocks (4 bytes each), the offset
of every block (4 each), then the blocks.  A block is its least id (4), number of
exceptions (2), bit width (1), the packed differences, and the exceptions'
positions (2 each) and differences (4 each).

Files are Parquet tables with one row per document, in ascending order of doc_id:
part, doc_id, start (ids before it in its part), n_tokens, payload.
"""

from __future__ import annotations

import json
import math
import os
import re
import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteplan.llm.hashing import in_pieces
from siteplan.llm.slices import id_bounds, range_of
from siteplan.sources.tables import checkpoint_root

BLOCK = 512
#: Share of a block's ids that its bit width must hold.
FITTING = 0.95
#: Text whose ids go into one part.
PART_BYTES = 16 << 20
#: Words, or pieces of them, whose ids a task remembers.
REMEMBERED_WORDS = 200_000

#: Characters of a word that is not worth remembering.
_LONG_WORD = 100

#: How tokenizers of the CLIP family prepare text: in lower case, each run of letters, digit and run of signs on its own.
_CLIP_NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
_CLIP_PIECES = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
#: Words of ASCII and the letters of Western Europe, and their pieces in lower case.
_COMMON = "^[!-~À-ÖØ-öø-ÿ]*$"
_PIECE = "'(?:[stmd]|re|ve|ll)|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@[-`{-~]+"
_ONE_PIECE = re.compile(f"{_PIECE}|")

_word_encoders: dict[str, _WordEncoder] = {}


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int, by_word: bool = False) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to a new folder ``path``.

    ``by_word`` encodes the distinct words of a few megabytes once.  It suits tokenizers that drop
    white space and never join text across it, for which the ids are the same.
    Null texts count as empty; rows with equal ids are kept, in the order of their
    payloads; null ids come first.  An empty table gives files without rows.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = max(1, math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PART_BYTES))
    bounds = id_bounds(docs, parts)
    encoded = docs.mapInArrow(
        lambda batches: _encoded(batches, tokenizer_file, end_id, by_word, bounds), "part int, doc_id long, n_tokens long, payload binary"
    )
    ordered = encoded.repartition(parts, "part").sortWithinPartitions("part", "doc_id", "payload")
    ordered.mapInArrow(_placed, "part int, doc_id long, start long, n_tokens long, payload binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and payload of each document."""
    files = spark.read.parquet(path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # a row per part
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return files.join(offsets, "part").select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "payload")


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the token files of a table of documents and return what they hold, with each document's checksum."""
    spark = documents.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/tables/token-ids-{uuid.uuid4().hex}"
    write_token_files(documents, path, tokenizer_file, end_id=1, by_word=True)
    return read_token_files(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document of a folder's ``documents`` table in its token files."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file)


def pack_ids(ids: np.ndarray) -> bytes:
    """Ids (below 2**32) as a payload of patched frame-of-reference blocks."""
    blocks = []
    for at in range(0, len(ids), BLOCK):
        own = ids[at : at + BLOCK].astype("<u4")
        least = own.min()
        gaps = own - least
        fits = int(np.partition(gaps, at_most := math.ceil(len(gaps) * FITTING) - 1)[at_most])
        width = fits.bit_length()
        beyond = np.flatnonzero(gaps >> np.uint32(width)) if width < 32 else np.zeros(0, int)
        bits = np.unpackbits(gaps.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
        head = struct.pack("<IHB", least, len(beyond), width)
        blocks.append(head + np.packbits(bits, bitorder="little").tobytes() + beyond.astype("<u2").tobytes() + gaps[beyond].astype("<u4").tobytes())
    first = 8 + 4 * len(blocks)
    index = first + np.cumsum([0, *map(len, blocks[:-1])]) if blocks else np.zeros(0)
    return struct.pack("<II", len(ids), len(blocks)) + index.astype("<u4").tobytes() + b"".join(blocks)


def unpack_ids(payload: bytes) -> np.ndarray:
    count, blocks = struct.unpack_from("<II", payload)
    out = np.zeros(count, dtype="<u4")
    for i, at in enumerate(np.frombuffer(payload, "<u4", blocks, 8).tolist()):
        own = out[i * BLOCK : (i + 1) * BLOCK]
        least, beyond, width = struct.unpack_from("<IHB", payload, at)
        size = (len(own) * width + 7) // 8
        bits = np.unpackbits(np.frombuffer(payload, np.uint8, size, at + 7), count=len(own) * width, bitorder="little")
        own[:] = bits.reshape(len(own), width) @ (np.uint32(1) << np.arange(width, dtype=np.uint32)) if width else 0
        positions = np.frombuffer(payload, "<u2", beyond, at + 7 + size)
        own[positions] = np.frombuffer(payload, "<u4", beyond, at + 7 + size + 2 * beyond)
        own += np.uint32(least)
    return out


def _encoded(batches, tokenizer_file: str, end_id: int, by_word: bool, bounds):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    if by_word:  # a worker serves many tasks
        words = _word_encoders.get(tokenizer_file) or _word_encoders.setdefault(tokenizer_file, _WordEncoder(Tokenizer.from_file(tokenizer_file)))
    else:
        tokenizer = Tokenizer.from_file(tokenizer_file)
    end = np.array([end_id], "<u4")
    for batch in in_pieces(batches):
        if by_word:
            ids = words.encode(batch.column("text"))
        else:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            ids = (np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        yield _packed(batch, ids, end, bounds)
        del ids  # not kept while the next texts are encoded


def _packed(batch: pa.RecordBatch, ids, end: np.ndarray, bounds) -> pa.RecordBatch:
    sizes, payloads = [], []
    for own in ids:
        sizes.append(len(own) + 1)
        payloads.append(pack_ids(np.append(own, end)))
    columns = [
        pa.array(range_of(batch.column("doc_id"), bounds), pa.int32()),
        batch.column("doc_id"),
        pa.array(sizes, pa.int64()),
        pa.array(payloads, pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "n_tokens", "payload"])


class _WordEncoder:
    """Ids of texts from those of their distinct words.

    Most words consist of few, frequent pieces that the tokenizer encodes one by one,
    so words are cut into pieces where it is known how they fall into them.
    """

    def __init__(self, tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.known: dict[str, bytes] = {}
        prepared = [json.loads(part.__getstate__()) if part else None for part in (tokenizer.normalizer, tokenizer.pre_tokenizer)]
        self.in_pieces = prepared == [_CLIP_NORMALIZER, _CLIP_PIECES]
        # The model knows other letters than those of ASCII by stand-ins for their bytes.
        self.letters = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"} if self.in_pieces else {}
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        of_texts, distinct = words.offsets.to_numpy(), words.flatten().dictionary_encode()
        del words  # a copy of all texts; what follows needs as much again
        parts = pc.ascii_split_whitespace(self._cut(distinct.dictionary))
        of_words, places, pieces = parts.offsets.to_numpy(), distinct.indices, parts.flatten().dictionary_encode()
        del parts, distinct
        codes = [self.known.get(piece) or self._new(piece) for piece in pieces.dictionary.to_pylist()]
        ends = np.cumsum([0, *(len(code) // 4 for code in codes)])
        ids = _lists(ends, np.frombuffer(b"".join(codes), "<u4")).take(pieces.indices)
        del codes, ends, pieces
        ids = _lists(ids.offsets.to_numpy()[of_words], ids.values).take(places)
        cuts, values = ids.offsets.to_numpy()[of_texts], ids.values.to_numpy()
        return [values[begin:end] for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def _cut(self, words: pa.Array) -> pa.Array:
        """The words, with spaces between their pieces where these are known."""
        if not self.in_pieces:
            return words
        common = pc.match_substring_regex(words, _COMMON)
        for token in self.special:
            common = pc.and_not(common, pc.match_substring(words, token, ignore_case=True))
        return pc.if_else(common, pc.replace_substring_regex(pc.utf8_lower(words), f"({_PIECE})", r"\1 "), words)

    def _new(self, piece: str) -> bytes:
        if self.in_pieces and _ONE_PIECE.fullmatch(piece) and piece not in self.special:
            ids = [token.id for token in self.model.tokenize(piece if piece.isascii() else piece.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        code = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= _LONG_WORD:
            self.known[piece] = code
        return code


def _lists(ends: np.ndarray, values) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(values))


def _placed(batches):
    """Number the ids within each part; its rows come in order, all to one task."""
    part, total = None, 0
    for batch in batches:
        starts = []
        for own, size in zip(batch.column("part").to_pylist(), batch.column("n_tokens").to_pylist()):
            if own != part:
                part, total = own, 0
            starts.append(total)
            total += size
        columns = [*batch.columns[:2], pa.array(starts, pa.int64()), *batch.columns[2:]]
        yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start", "n_tokens", "payload"])


def _checksums(batches):
    for batch in batches:
        ids = [unpack_ids(payload) for payload in batch.column("payload").to_pylist()]
        sums = pa.array([zlib.crc32(own.tobytes()) for own in ids], pa.int64())
        sizes = pa.array([len(own) for own in ids], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), sizes, sums], ["doc_id", "start", "n_tokens", "ids_crc32"])
