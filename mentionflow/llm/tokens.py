"""Token ids of documents in a compact binary format, and reading them back.

Texts are encoded with a byte-level BPE tokenizer. A segment holds the ids of
some consecutive documents as blocks of 16,384 ids. Each block stores its
minimum, the differences to it packed at a width that most of them fit, and the
few larger ones in a list of exceptions. An index says where each block starts,
so one document's ids can be read without the rest of its segment.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionflow.llm.tables import read_corpus, saved
from mentionflow.llm.words import pieces, text_bytes
from mentionflow.llm.workers import keep

BLOCK = 16_384
HEAD = np.dtype([("low", "<u4"), ("count", "<u2"), ("width", "u1"), ("high_width", "u1"), ("exceptions", "<u2"), ("pad", "<u2")])
PERCENTILES = (75, 90, 95, 98, 100)
SEGMENT_SCHEMA = ("part INT, segment INT, doc_ids BINARY, doc_lengths BINARY, n_tokens LONG, "
                  "block_starts BINARY, blocks BINARY")


def pack(values: np.ndarray, width: int) -> bytes:
    """Pack whole numbers below 2**width, lowest bit first."""
    if not width or not len(values):
        return b""
    if width in (8, 16, 32):
        return values.astype(f"<u{width // 8}").tobytes()
    bits = np.unpackbits(values.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def packed_size(count: int, width: int) -> int:
    return (count * width + 7) // 8


def unpack(data: bytes, count: int, width: int) -> np.ndarray:
    """The inverse of :func:`pack`."""
    if not width or not count:
        return np.zeros(count, dtype=np.uint32)
    if width in (8, 16, 32):
        return np.frombuffer(data, dtype=f"<u{width // 8}", count=count).astype(np.uint32)
    bits = np.unpackbits(np.frombuffer(data, dtype=np.uint8), count=count * width, bitorder="little")
    full = np.zeros((count, 32), dtype=np.uint8)
    full[:, :width] = bits.reshape(count, width)
    return np.packbits(full, axis=1, bitorder="little").view("<u4").ravel()


def encode_block(ids: np.ndarray) -> bytes:
    """One block: header, packed low bits, places of the exceptions, their high bits."""
    low = int(ids.min())
    rest = (ids - low).astype(np.uint32)
    top = int(rest.max()).bit_length()
    best = None
    for at in np.percentile(rest, PERCENTILES, method="higher"):
        width = int(at).bit_length()
        over = int(np.count_nonzero(rest >> np.uint32(width))) if width < 32 else 0
        size = packed_size(len(rest), width) + over * 2 + packed_size(over, top - width)
        if best is None or size < best[0]:
            best = (size, width)
    width = best[1]
    high = rest >> np.uint32(width) if width < 32 else np.zeros(len(rest), dtype=np.uint32)
    places = np.flatnonzero(high)
    head = np.array([(low, len(ids), width, top - width, len(places), 0)], dtype=HEAD)
    return b"".join([head.tobytes(), pack(rest & np.uint32((1 << width) - 1), width),
                     places.astype("<u2").tobytes(), pack(high[places], top - width)])


def decode_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that starts at a byte of a segment."""
    head = np.frombuffer(data, dtype=HEAD, count=1, offset=start)[0]
    count, width, high, over = (int(head[k]) for k in ("count", "width", "high_width", "exceptions"))
    at = start + HEAD.itemsize
    ids = unpack(data[at:at + packed_size(count, width)], count, width)
    at += packed_size(count, width)
    places = np.frombuffer(data, dtype="<u2", count=over, offset=at)
    at += 2 * over
    ids[places] |= unpack(data[at:at + packed_size(over, high)], over, high) << np.uint32(width)
    return ids + np.uint32(head["low"])


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """All blocks of a segment and where each starts."""
    blocks = [encode_block(ids[k:k + BLOCK]) for k in range(0, len(ids), BLOCK)]
    return np.cumsum([0, *map(len, blocks)])[:-1].astype("<u4"), b"".join(blocks)


def decode_ids(block_starts: bytes, blocks: bytes, begin: int = 0, end: int | None = None) -> np.ndarray:
    """Ids ``begin`` to ``end`` of a segment; only the blocks that hold them are read."""
    starts = np.frombuffer(block_starts, dtype="<u4")
    last = len(starts) if end is None else -(-end // BLOCK)
    got = [decode_block(blocks, int(s)) for s in starts[begin // BLOCK:last]]
    ids = np.concatenate(got) if got else np.zeros(0, dtype=np.uint32)
    shift = begin // BLOCK * BLOCK
    return ids[begin - shift:None if end is None else end - shift]


#: Bytes that surely begin a non-blank character; some others begin Unicode blanks.
_SOLID = np.ones(256, dtype=bool)
_SOLID[:33] = False
_SOLID[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_SPACE = np.isin(np.arange(256), [10, 32])
_MARK = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
# Two-byte characters that are surely letters: most of Latin and Cyrillic, without the signs for times and divide.
_LETTER_FIRST = np.isin(np.arange(256), [*range(0xC3, 0xC9), 0xD0, 0xD1])
_LETTER_SECOND = np.isin(np.arange(256), [b for b in range(0x80, 0xC0) if b not in (0x97, 0xB7)])


class TextEncoder:
    """Encodes batches of texts; equal stretches of text are encoded once.

    The byte-level split pattern always breaks before a space or newline that a
    non-blank character follows, and between a letter or digit and a punctuation
    mark. So texts can be cut there, except in and before added tokens, and the
    ids of the pieces joined. Other tokenizers get whole texts.
    """

    #: Pieces that are encoded as one text.
    TOGETHER = 2_000

    def __init__(self, tokenizer_file: str, keep_pieces: int = 1_500_000):
        #: Pieces kept before the memory of earlier batches is given up.
        self.keep_pieces = keep_pieces
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        rules = json.loads(self.tokenizer.to_str())
        split = rules.get("pre_tokenizer") or {}
        self.added = [t["content"] for t in rules["added_tokens"]]
        self.cut = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                    and not split.get("add_prefix_space") and not rules.get("normalizer")
                    and not any(t["content"].split() != [t["content"]] or t["lstrip"] or t["rstrip"] or t["single_word"]
                                for t in rules["added_tokens"]))
        # A byte-level token has one character for each byte it stands for.
        self.width = np.zeros(self.tokenizer.get_vocab_size() + 1, dtype=np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.width[number] = len(token)
        for token in rules["added_tokens"]:
            self.width[token["id"]] = len(token["content"].encode())
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(1 << 20, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Marks the bytes where a piece begins, apart from the first of each text."""
        begins = np.zeros(len(data), dtype=bool)
        if not self.cut:
            return begins
        begins[:-1] = _SPACE[data[:-1]] & _SOLID[data[1:]]
        word = _ALNUM[data[:-1]]
        word[1:] |= _LETTER_FIRST[data[:-2]] & _LETTER_SECOND[data[1:-1]]
        begins[1:] |= word & _MARK[data[1:]]
        for token in self.added:
            for found in re.finditer(re.escape(token.encode()), data):
                begins[max(found.start() - 1, 0):found.end()] = False
        return begins

    def joinable(self, texts: pa.Array) -> np.ndarray:
        """Which pieces have the same ids wherever they stand: those that begin with a space and a non-blank."""
        data, rows = text_bytes(texts)
        joinable = np.zeros(len(texts), dtype=bool)
        if self.cut:
            longer = np.flatnonzero(np.diff(rows) > 1)
            joinable[longer] = _SPACE[data[rows[longer]]] & _SOLID[data[rows[longer] + 1]]
            for token in self.added:
                joinable &= ~pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        return joinable

    def learn(self, texts: pa.Array) -> np.ndarray:
        """Encode new pieces and return their numbers; joinable ones go in long texts, cut again by byte counts."""
        joinable = self.joinable(texts)
        joined, alone = np.flatnonzero(joinable), np.flatnonzero(~joinable)
        groups = [joined[k:k + self.TOGETHER] for k in range(0, len(joined), self.TOGETHER)]
        used, ends = int(self.starts[-1]), [self.starts]
        for group in [*groups, *alone.reshape(-1, 1)]:
            data, rows = text_bytes(texts.take(pa.array(group)))
            ids = np.array(self.tokenizer.encode_batch_fast([data.tobytes().decode()], add_special_tokens=False)[0].ids,
                           dtype=np.uint32)
            if used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), dtype=np.uint32)])
            self.ids[used:used + len(ids)] = ids
            ends.append(used + (np.searchsorted(np.cumsum(self.width[ids]), rows[1:]) + 1 if len(group) > 1
                                else np.array([len(ids)])))
            used += len(ids)
        numbers = np.empty(len(texts), dtype=np.int64)
        numbers[np.concatenate([joined, alone])] = np.arange(len(texts)) + len(self.starts) - 1
        self.starts = np.concatenate(ends)
        return numbers

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, and the number of ids of each text."""
        data, rows = text_bytes(column)
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(rows) - 1, dtype=np.int64)
        begins = self.cuts(data)
        begins[rows[1:] - 1] = False  # blanks that end a text stay together, whatever the next one begins with
        begins[rows[:-1][rows[:-1] < len(data)]] = True
        at = np.flatnonzero(begins)
        offsets = np.append(at, len(data)).astype(np.int64)
        parts = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        texts = parts.dictionary.to_pylist()
        if len(self.known) > self.keep_pieces:
            self.forget()
        number = np.fromiter(map(self.known.get, texts, repeat(-1)), dtype=np.int64, count=len(texts))
        new = np.flatnonzero(number < 0)
        if len(new):
            number[new] = self.learn(parts.dictionary.take(pa.array(new)))
            self.known.update(zip(map(texts.__getitem__, new.tolist()), number[new].tolist()))
        first, lengths = self.starts[number], self.starts[number + 1] - self.starts[number]
        number = parts.indices.to_numpy()
        first, lengths = first[number], lengths[number]
        ends = np.cumsum(lengths)
        places = np.repeat((first - (ends - lengths)).astype(np.int32), lengths)
        places += np.arange(len(places), dtype=np.int32)
        ids = self.ids[places]
        total = np.append(0, ends)
        return ids, np.diff(total[np.searchsorted(at, rows)])


def write_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                 end_id: int = 0, segment_bytes: int = 4 << 20, keep_pieces: int = 1_500_000) -> DataFrame:
    """Encode all texts and store them in ascending key order; returns the stored segments.

    A null text is empty; each document ends with ``end_id``. Repeated keys are
    stored one after the other. A segment covers about ``segment_bytes`` of
    text, or one longer text. Each Python worker remembers the ids of up to
    ``keep_pieces`` stretches of text (about 150 bytes each) and some more; with
    fewer, it encodes more of them again.
    """
    from pyspark import TaskContext

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment = keep(TextEncoder, tokenizer_file, keep_pieces), TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in pieces(batch, text, segment_bytes):
                ids, lengths = encoder.encode(piece.column(text))
                ends = np.cumsum(lengths)
                ids = np.insert(ids, ends, end_id)
                starts, blocks = encode_ids(ids)
                keys = piece.column(key).to_numpy(zero_copy_only=False).astype("<i8")
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "segment": pa.array([segment], pa.int32()),
                    "doc_ids": [keys.tobytes()], "doc_lengths": [(lengths + 1).astype("<u4").tobytes()],
                    "n_tokens": pa.array([len(ids)], pa.int64()),
                    "block_starts": [starts.tobytes()], "blocks": [blocks]})
                segment += 1

    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    return saved(ordered.mapInArrow(encode, SEGMENT_SCHEMA), "tokens", batch_bytes=4 * segment_bytes)


def read_tokens(segments: DataFrame) -> DataFrame:
    """One row per stored document: key, place of its first id in the corpus, length, CRC-32 of its ids."""
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row per written file, so the running sum over them is small.
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("_before"))
    in_part = Window.partitionBy("part").orderBy("segment")
    starts = (segments.select("part", "segment", "n_tokens")
              .withColumn("_inside", F.sum("n_tokens").over(in_part) - F.col("n_tokens"))
              .join(before, "part").select("part", "segment", (F.col("_before") + F.col("_inside")).alias("start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                keys = np.frombuffer(one["doc_ids"], dtype="<i8")
                lengths = np.frombuffer(one["doc_lengths"], dtype="<u4").astype(np.int64)
                ids = memoryview(decode_ids(one["block_starts"], one["blocks"]).astype("<u4")).cast("B")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array([one["part"]] * len(keys), pa.int32()),
                     pa.array([one["segment"]] * len(keys), pa.int32()), pa.array(ends - lengths),
                     pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["doc_id", "part", "segment", "_at", "n_tokens", "ids_crc32"])

    read = (segments.select("part", "segment", "doc_ids", "doc_lengths", "block_starts", "blocks")
            .mapInArrow(decode, "doc_id LONG, part INT, segment INT, _at LONG, n_tokens LONG, ids_crc32 LONG"))
    return (read.join(starts, ["part", "segment"])
            .select("doc_id", (F.col("start") + F.col("_at")).alias("start"), "n_tokens", "ids_crc32"))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids and check them by reading the files back.

    One row per document; an empty table gives an empty result.
    """
    return read_tokens(write_tokens(read_corpus(spark, tables_dir, "documents"), tokenizer_path()))
