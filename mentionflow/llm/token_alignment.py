"""Where the tokens of two tokenizers cover the same text.

Both tokenizers cut a text into tokens whose bytes, joined, give the text back.
Merging the two lists of token ends shows which tokens overlap, and where both
end at once the text falls into groups. The merge is split along its diagonals
into pieces of equal work, which do not depend on each other.

Neither tokenizer forms a token across the start of a spaced word, so texts are
cut there, and equal words are encoded and aligned once. How common a pair of
token ids is in the corpus is counted per block of texts, joined over all
blocks, and sent back to each block once per pair, however many texts hold it.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.tables import read_corpus, saved
from mentionflow.llm.tokens import tokenizer_path
from mentionflow.llm.words import pieces, text_bytes
from mentionflow.llm.workers import release

#: Token ends that one piece of a merge handles.
WORK = 1 << 16


def split_points(a: np.ndarray, b: np.ndarray, work: int = WORK) -> np.ndarray:
    """How many of the ascending ``a`` stand among the first 0, ``work``, 2 ``work``... ends of the merge.

    Found by binary search on each diagonal; where ends are equal, ``a`` comes first.
    """
    diagonals = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while True:
        open_ = low < high
        if not open_.any():
            return low
        middle = (low + high) // 2
        at = np.flatnonzero(open_)
        before = a[middle[at]] <= b[diagonals[at] - middle[at] - 1]
        low[at[before]] = middle[at[before]] + 1
        high[at[~before]] = middle[at[~before]]


def align(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The overlapping pairs of tokens, and the group of each token, from both lists of token ends.

    Returns the pairs as places in ``a`` and in ``b``, in text order, and the
    group number of every token of ``a`` and of ``b``.
    """
    cuts = split_points(a, b, work)
    ends = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    left, right = [], []
    group_a, group_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
    groups = 0
    for k in range(len(cuts) - 1):
        i0, i1 = int(cuts[k]), int(cuts[k + 1])
        j0, j1 = int(ends[k]) - i0, int(ends[k + 1]) - i1
        mine_a, mine_b = a[i0:i1], b[j0:j1]
        # A token that ends overlaps the token of the other list that is open then.
        open_b = j0 + np.searchsorted(mine_b, mine_a, side="left")
        open_a = i0 + np.searchsorted(mine_a, mine_b, side="right")
        both = a[np.maximum(open_a - 1, 0)] == mine_b if len(a) else np.zeros(len(mine_b), dtype=bool)
        both &= open_a > 0
        first = np.concatenate([np.arange(i0, i1), open_a[~both]])
        second = np.concatenate([open_b, np.arange(j0, j1)[~both]])
        order = np.argsort(first + second, kind="stable")
        left.append(first[order])
        right.append(second[order])
        # Groups go on from the piece before: count the common ends so far.
        closed = groups + np.cumsum(both)
        group_b[j0:j1] = closed - both
        before = np.append(groups, closed)
        group_a[i0:i1] = before[open_b - j0]
        groups = int(before[-1])
    return np.concatenate(left), np.concatenate(right), group_a, group_b


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary, by id.

    Such vocabularies write printable Latin-1 bytes as themselves and the other
    bytes, in order, as the characters from U+0100.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    found = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        # Special tokens may hold other characters; they never come from a text here.
        found[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return found


def piece_bytes(piece: str) -> bytes:
    """The bytes of a sentence piece: U+2581 is a space, <0xHH> the byte HH."""
    byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


class WordAligner:
    """Encodes and aligns stretches of text, each distinct one once, with numbers for the stretches.

    A stretch begins at a space that follows no other space and precedes a
    character that is surely not blank, or at the start of a text.
    """

    #: Distinct stretches kept at most; before there are more, those of earlier texts are given up.
    KEEP = 400_000
    #: Stretches that are encoded as one text.
    TOGETHER = 2_000
    #: What can be encoded together with its neighbours.
    JOINS = re.compile("^ [^\\x00-\\x20\\x80-\\xbf\\u1000-\\u3fff](?:.*[^ ])?$", re.DOTALL)

    def __init__(self, byte_level_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_file)
        pieces_of_b = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        split = json.loads(self.a.to_str()).get("pre_tokenizer") or {}
        if split.get("type") != "ByteLevel" or not split.get("use_regex", True) or split.get("add_prefix_space"):
            raise ValueError("the first tokenizer must split texts before spaced words and add no space")
        if any("▁" in p.lstrip("▁") for p in pieces_of_b):
            raise ValueError("the second tokenizer has tokens that reach into the next word")
        self.bytes_a = byte_level_tokens(self.a.get_vocab())
        self.bytes_b = [piece_bytes(p) for p in pieces_of_b]
        self.width_a = np.array([len(t) for t in self.bytes_a], dtype=np.int64)
        self.width_b = np.array([len(t) for t in self.bytes_b], dtype=np.int64)
        # Ids as text with what may follow them: another id of the same side, the other side, or a new group.
        names = [str(k) for k in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.names = np.array([n + mark for n in names for mark in ",|;"], dtype=object)
        self.digits = np.array([len(n) for n in names], dtype=np.int64)
        self.solid = np.ones(256, dtype=bool)
        self.solid[:33] = False
        self.solid[[0xC2, 0xE1, 0xE2, 0xE3]] = False
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups_text: list[str] = []
        #: For each stretch: tokens of a and of b, groups, and whether both tokenizers kept its bytes.
        self.counts = np.zeros((0, 3), dtype=np.int64)
        self.whole = np.zeros(0, dtype=bool)
        #: Pairs of ids that overlap in each stretch, one stretch after the other.
        self.pairs = np.zeros(0, dtype=np.int64)
        self.pair_starts = np.zeros(1, dtype=np.int64)

    def learn(self, texts: list[str]) -> None:
        joined, alone = [], []
        for text in texts:
            (joined if self.JOINS.match(text) else alone).append(text)
        groups = [joined[k:k + self.TOGETHER] for k in range(0, len(joined), self.TOGETHER)] + [[t] for t in alone]
        learned = []
        while groups:
            group = groups.pop()
            found = self.encode_group(group)
            if found is None and len(group) > 1:  # find the stretch whose bytes a tokenizer changed
                groups += [group[:len(group) // 2], group[len(group) // 2:]]
                continue
            self.known.update(zip(group, range(len(self.known), len(self.known) + len(group))))
            learned.append(found or ([""], np.zeros((1, 3), dtype=np.int64), np.zeros(1, dtype=bool),
                                     np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64)))
        if learned:
            text, counts, whole, pairs, sizes = zip(*learned)
            for t in text:
                self.groups_text += t
            self.counts = np.concatenate([self.counts, *counts])
            self.whole = np.concatenate([self.whole, *whole])
            self.pairs = np.concatenate([self.pairs, *pairs])
            self.pair_starts = np.append(self.pair_starts, self.pair_starts[-1] + np.cumsum(np.concatenate(sizes)))

    def encode_group(self, group: list[str]) -> tuple | None:
        """What :meth:`learn` keeps of stretches encoded as one text; None if a tokenizer changed its bytes."""
        text = "".join(group)
        data = text.encode()
        ids_a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        ids_b = self.b.encode([text[1:]], num_threads=1)[0]
        if (b"".join(map(self.bytes_a.__getitem__, ids_a)) != data
                or b"".join(map(self.bytes_b.__getitem__, ids_b)) != data):
            return None
        ids_a, ids_b = np.array(ids_a, dtype=np.int64), np.array(ids_b, dtype=np.int64)
        ends_a, ends_b = np.cumsum(self.width_a[ids_a]), np.cumsum(self.width_b[ids_b])
        left, right, group_a, group_b = align(ends_a, ends_b)
        ends = np.cumsum([len(t.encode()) for t in group])
        last_a, last_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        last_group = group_a[last_a]
        counts = np.diff(np.stack([last_a + 1, last_b + 1, last_group + 1], axis=1), axis=0, prepend=0)
        # Tokens by group, those of a first; what follows one tells which mark stands after it.
        side = np.append(np.zeros(len(ids_a), dtype=np.int64), np.ones(len(ids_b), dtype=np.int64))
        number, token = np.append(group_a, group_b), np.append(ids_a, ids_b)
        order = np.argsort(2 * number + side, kind="stable")
        side, number, token = side[order], number[order], token[order]
        mark = np.full(len(token), 2)
        mark[:-1] = np.where(number[1:] != number[:-1], 2, np.where(side[1:] != side[:-1], 1, 0))
        written = "".join(self.names[3 * token + mark].tolist())
        upto = np.append(0, np.cumsum(self.digits[token] + 1))[np.searchsorted(number, last_group, side="right")].tolist()
        texts = [written[s:e] for s, e in zip([0, *upto[:-1]], upto)]
        per_stretch = np.bincount(np.searchsorted(last_a, left), minlength=len(group))
        return texts, counts, np.ones(len(group), dtype=bool), ids_a[left] << 32 | ids_b[right], per_stretch

    def stretches(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each stretch of all texts in turn, and where each text's begin. Empty texts have none."""
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        data, rows = text_bytes(column)
        filled = np.diff(rows) > 0
        # Every text that is not empty gets a space before it.
        spaced = np.insert(data, rows[:-1][filled], 32)
        rows = rows + np.append(0, np.cumsum(filled))
        begins = np.zeros(len(spaced) + 1, dtype=bool)
        begins[1:-2] = (spaced[1:-1] == 32) & (spaced[:-2] != 32) & self.solid[spaced[2:]]
        begins[rows[:-1]] = True
        at = np.flatnonzero(begins[:-1])
        if not len(at):
            return at, np.zeros(len(rows), dtype=np.int64)
        offsets = np.append(at, len(spaced)).astype(np.int64)
        parts = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(spaced)).dictionary_encode()
        texts = parts.dictionary.to_pylist()
        if len(self.known) + sum(t not in self.known for t in texts) > self.KEEP:
            self.forget()
        self.learn([t for t in texts if t not in self.known])
        number = np.fromiter(map(self.known.__getitem__, texts), dtype=np.int64, count=len(texts))
        return number[parts.indices.to_numpy()], np.searchsorted(at, rows)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1...`` of each run, one run after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


BLOCK_SCHEMA = ("block LONG, doc_ids BINARY, counts BINARY, groups ARRAY<STRING>, stretch_counts BINARY, stretches BINARY, "
                "pair_counts BINARY, pair_places BINARY, pairs BINARY, pair_docs BINARY")
RESULT_SCHEMA = ("doc_id LONG, n_a LONG, n_b LONG, n_groups LONG, n_links LONG, n_best LONG, count_sum LONG, "
                 "groups_sha256 STRING")


def planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers as all their lowest bytes, then all second ones and so on; small numbers then compress well."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel()


def numbered_by_use(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, most frequent first, and the place of each value among them."""
    distinct, place, uses = np.unique(values, return_inverse=True, return_counts=True)
    order = np.argsort(-uses, kind="stable")
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    return distinct[order], rank[place]


def block_row(aligner: WordAligner, keys: np.ndarray, column: pa.Array) -> dict[str, object]:
    """Everything known of a block of documents before their pairs are counted in the whole corpus.

    Besides the results of each document these are its stretches, the pairs of
    each stretch, and in how many of the documents each pair occurs.
    """
    used, starts = aligner.stretches(column)
    sizes = np.diff(starts)
    # A text that a tokenizer does not give back has no tokens.
    doc = np.repeat(np.arange(len(sizes)), sizes)
    broken = np.bincount(doc[~aligner.whole[used]], minlength=len(sizes)) > 0
    used, doc = used[~broken[doc]], doc[~broken[doc]]
    sizes = np.bincount(doc, minlength=len(sizes))
    ends = np.cumsum(sizes)
    counts = np.zeros((len(sizes) + 1, 4), dtype=np.int64)
    per_stretch = np.diff(aligner.pair_starts)
    for column_, values in enumerate([*aligner.counts.T, per_stretch]):
        total = np.append(0, np.cumsum(values[used]))
        counts[:-1, column_] = total[ends] - total[ends - sizes]
    texts = list(map(aligner.groups_text.__getitem__, used.tolist()))
    groups = [hashlib.sha256("".join(texts[e - n:e])[:-1].encode()).hexdigest() if n else ""
              for e, n in zip(ends.tolist(), sizes.tolist())]

    stretches, place = numbered_by_use(used)
    pair_counts = per_stretch[stretches]
    pairs, pair_places = numbered_by_use(aligner.pairs[spread(aligner.pair_starts[stretches], pair_counts)])
    # In how many documents each pair occurs: first each stretch once per document, then each pair.
    once = np.unique(doc * max(len(stretches), 1) + place)
    inside, at = once // max(len(stretches), 1), once % max(len(stretches), 1)
    n = pair_counts[at]
    held = pair_places[spread((np.cumsum(pair_counts) - pair_counts)[at], n)]
    held = np.unique(np.repeat(inside, n) * max(len(pairs), 1) + held) % max(len(pairs), 1)
    return {"doc_ids": keys.astype("<i8").tobytes(), "counts": counts[:-1].astype("<i8").tobytes(), "groups": groups,
            "stretch_counts": planes(sizes), "stretches": planes(place),
            "pair_counts": planes(pair_counts), "pair_places": planes(pair_places),
            "pairs": pairs.astype("<i8").tobytes(), "pair_docs": np.bincount(held, minlength=len(pairs)).astype("<i8").tobytes()}


def block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block and pair: its place in the block, the pair, and how many of the block's documents hold it."""
    for batch in batches:
        for row in batch.to_pylist():
            pairs = np.frombuffer(row["pairs"], dtype="<i8")
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(pairs), row["block"])), pa.array(np.arange(len(pairs), dtype=np.int32)),
                 pa.array(pairs), pa.array(np.frombuffer(row["pair_docs"], dtype="<i8"))],
                names=["block", "place", "pair", "docs"])


def block_results(blocks: pa.Table, rated: pa.Table) -> pa.Table:
    """The results of a block's documents, now that it is known how common its pairs are."""
    row = blocks.to_pylist()[0]
    order = np.argsort(rated.column("place").to_numpy())
    sums = []
    for values in (rated.column("best").to_numpy(), rated.column("docs").to_numpy()):
        # Sums over the pairs of each stretch, then over the stretches of each document.
        for places, sizes in ((row["pair_places"], row["pair_counts"]), (row["stretches"], row["stretch_counts"])):
            values = values[order] if places is row["pair_places"] else values
            total = np.append(0, np.cumsum(values[from_planes(places)].astype(np.int64)))
            ends = np.cumsum(from_planes(sizes).astype(np.int64))
            values = np.diff(total[np.append(0, ends)])
        sums.append(values)
    counts = np.frombuffer(row["counts"], dtype="<i8").reshape(-1, 4)
    return pa.table({"doc_id": np.frombuffer(row["doc_ids"], dtype="<i8"),
                     **{name: counts[:, k].copy() for k, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))},
                     "n_best": sums[0], "count_sum": sums[1], "groups_sha256": pa.array(row["groups"], pa.string())})


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, key: str = "doc_id", text: str = "text",
                     block_bytes: int = 8 << 20) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and of a sentence-piece tokenizer (B) overlap in each text.

    Both encode a space and the text, special strings as plain text. Returns
    ``doc_id``, the numbers of tokens, of groups between common ends and of
    overlapping pairs, ``n_best`` (pairs that are the most common one of their A
    id in the corpus, ties included), ``count_sum`` (over all pairs, how many
    documents hold them) and a hash of the groups written as ids.

    Null and empty texts, and those that a tokenizer does not give back byte for
    byte, have no tokens: zeros and an empty hash. Each row counts as a document,
    repeated ones too.
    """
    from pyspark import TaskContext

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        aligner, block = WordAligner(byte_level_file, piece_file), TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in pieces(batch, text, block_bytes):
                row = {"block": block} | block_row(aligner, piece.column(key).to_numpy(zero_copy_only=False), piece.column(text))
                yield pa.RecordBatch.from_pylist([row], schema)
                block += 1
        # Most words are new to the next task, so keeping these would save little.
        del aligner
        release()

    kinds = {"LONG": pa.int64(), "BINARY": pa.binary(), "ARRAY<STRING>": pa.list_(pa.string())}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ") for c in BLOCK_SCHEMA.split(", "))])
    blocks = saved(docs.select(key, text).mapInArrow(encode, BLOCK_SCHEMA), "aligned", large_rows=True)
    pairs = blocks.select("block", "pairs", "pair_docs").mapInArrow(
        block_pairs, "block LONG, place INT, pair LONG, docs LONG")
    totals = saved(pairs.groupBy("pair").agg(F.sum("docs").alias("docs")), "pair-counts")
    first_id = F.shiftright("pair", 32).alias("id_a")
    # One row per id of A, so at most as many as its vocabulary has.
    most = F.broadcast(totals.groupBy(first_id).agg(F.max("docs").alias("most")))
    rated = (totals.select("pair", "docs", first_id).join(most, "id_a")
             .select("pair", "docs", (F.col("docs") == F.col("most")).cast("int").alias("best")))
    back = pairs.select("block", "place", "pair").join(rated, "pair").select("block", "place", "docs", "best")
    return blocks.groupBy("block").cogroup(back.groupBy("block")).applyInArrow(block_results, RESULT_SCHEMA)


def align_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overlap of two public tokenizers in every document."""
    return align_tokenizers(read_corpus(spark, tables_dir, "documents"), tokenizer_path(),
                            tokenizer_path("piece_bpe_32k.model"))
