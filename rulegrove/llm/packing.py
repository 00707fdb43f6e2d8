"""Packing tokenised documents into fixed-length training sequences.

Pieces have whole lengths from 1 to the sequence length, so the packing
problem is fully described by how many pieces there are of each length.  That
histogram has at most 1,024 rows at any corpus size.  The plan is made on it:
first the Martello-Toth reduction fixes sequences that provably dominate every
other choice for their longest piece, then best-fit decreasing packs the rest.
The tasks then number the pieces of each length and read their place off the
plan.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from bisect import bisect_right, insort
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rulegrove.llm.tables import id_and_text, small_batches, table, tokenizer_file
from rulegrove.session import materialize, shuffle_partitions

SEQUENCE_TOKENS = 1024
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"

# The split pattern of byte-level BPE: no token crosses these boundaries.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


# The same split for texts of Latin letters, as a plain pattern that runs faster.
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_OTHER_CHARACTER = re.compile(f"[^{_LATIN}\t-\r -~]")
_LATIN_SPLIT = re.compile(
    rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LATIN}]+| ?[0-9]+| ?[^\s{_LATIN}0-9]+|\s+(?!\S)|\s+")


class WordCache(dict):
    """Token ids of each split of a text, as little-endian 32-bit bytes.

    BPE encodes every split on its own, so frequent ones are encoded once.
    The cache starts anew at ``limit`` entries, which bounds a task's memory.
    ``added`` holds tokens with an id of their own, such as end marks.  They
    are taken out of a text before it is split.
    """

    def __init__(self, encode: Callable[[str], list[int]], added: dict[str, int], limit: int = 500_000) -> None:
        super().__init__()
        self.encode_word, self.limit = encode, limit
        self.added = {token: array("I", [i]).tobytes() for token, i in added.items()}
        longest_first = sorted(map(re.escape, added), key=len, reverse=True)
        self.at_added = re.compile(f"({'|'.join(longest_first)})").split if added else lambda text: [text]
        self.find = regex.compile(SPLIT).findall

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encode_word(word)).tobytes()
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        find = self.find if _OTHER_CHARACTER.search(text) else _LATIN_SPLIT.findall
        return b"".join(self.added[part] if i % 2 else b"".join(map(self.__getitem__, find(part)))
                        for i, part in enumerate(self.at_added(text)))


def added_tokens(vocabulary: bytes) -> dict[str, int]:
    """The tokens that a tokenizers JSON file finds in a text before all others."""
    tokens = json.loads(vocabulary).get("added_tokens") or []
    if any(t.get(rule) for t in tokens for rule in ("single_word", "lstrip", "rstrip")):
        raise ValueError("the file has added tokens that depend on the text around them")
    return {t["content"]: t["id"] for t in tokens}


def word_encoder(vocabulary: bytes) -> Callable[[str], list[int]]:
    """Encode short texts with the merges of a tokenizers JSON file.

    Where every merge makes the next id, as in byte-level BPE files made by
    training, ids serve as ranks and the faster tiktoken encoder gives the same
    ids.  Other files are left to the tokenizers library.
    """
    model = json.loads(vocabulary)["model"]
    ids = model["vocab"]
    merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != list(range(256, 256 + len(merged))):
        tokenizer = Tokenizer.from_buffer(vocabulary)
        tokenizer.encode_special_tokens = True
        return lambda word: tokenizer.encode(word, add_special_tokens=False).ids
    # Byte-level files write printable bytes as themselves, others from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): i for token, i in ids.items() if i < 256 + len(merged)}
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


@lru_cache(1)
def _word_cache(vocabulary: bytes) -> WordCache:
    """One cache for each Python worker, kept between its tasks."""
    return WordCache(word_encoder(vocabulary), added_tokens(vocabulary))


def token_pieces(docs: DataFrame, vocabulary, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 (and ids).

    ``vocabulary`` is a broadcast of the tokenizer's JSON file.  A document is
    its ids and ``end_id``; NULL and empty texts are the end id alone.  Longer
    documents are cut so that only the first piece may be short of
    ``capacity``.
    """
    def run(batches):
        cache = _word_cache(vocabulary.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in small_batches(batches):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = cache.encode(text) + end
                n = len(ids) // 4
                start, piece = 0, 0
                while start < n:
                    length = (n - start) % capacity or capacity
                    part = ids[4 * start:4 * (start + length)]
                    rows.append((doc, piece, start, length, zlib.crc32(part), part))
                    start, piece = start + length, piece + 1
            columns = list(zip(*rows)) or [[]] * 6
            arrays = [pa.array(c, t) for c, t in zip(columns, [
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()])]
            yield pa.RecordBatch.from_arrays(arrays[:5 + with_ids],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return id_and_text(docs, id_col, text_col).mapInArrow(run, schema)


class Plan:
    """Where the pieces of each length go.

    An entry of a length says: the next ``count`` pieces fill consecutive
    sequences from ``sequence`` on, ``each`` to a sequence, from ``offset``.
    """

    def __init__(self, lengths: dict[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.left = {n: c for n, c in lengths.items() if c}
        self.entries: dict[int, list[tuple[int, int, int, int, int]]] = {n: [] for n in self.left}
        self.placed = dict.fromkeys(self.left, 0)
        self.sequences = 0
        self._reduce()
        self._best_fit()

    def _place(self, length: int, count: int, sequence: int, offset: int, each: int) -> None:
        self.entries[length].append((self.placed[length], count, sequence, offset, each))
        self.placed[length] += count
        self.left[length] -= count

    def _fix(self, *lengths: int) -> None:
        """Open as many sequences of exactly these pieces as the counts allow."""
        times = min(self.left[n] // lengths.count(n) for n in lengths)
        offset = 0
        for n in lengths:
            self._place(n, times, self.sequences, offset, 1)
            offset += n
        self.sequences += times

    def _reduce(self) -> None:
        """Martello-Toth: fix the dominating set of each longest piece.

        With room r beside piece j, a set that holds j dominates all others
        when it is j alone and nothing fits; j with k = r; j with the largest
        fitting k when no two pieces fit in r; or j with a pair that no other
        fitting pair exceeds in either piece when no three pieces fit.
        """
        sizes = sorted(self.left)
        for j in sorted(self.left, reverse=True):
            while self.left[j]:
                # Lengths at hand beside one piece of length j.
                others = [n for n in sizes if self.left[n] - (n == j) > 0]
                chosen = self._dominating(j, others)
                if chosen is None:
                    break
                self._fix(*chosen)
            sizes = [n for n in sizes if self.left[n]]

    def _dominating(self, j: int, others: list[int]) -> tuple[int, ...] | None:
        room = self.capacity - j
        at = bisect_right(others, room)
        if not at:
            return (j,)
        k = others[at - 1]

        def spare(n: int, *used: int) -> int:
            return self.left[n] - (n == j) - used.count(n)

        least = others[0]
        second = least if spare(least, least) > 0 else (others[1] if len(others) > 1 else None)
        if k == room or second is None or least + second > room:
            return j, k
        third = next((n for n in others if spare(n, least, second) > 0), None)
        if third is not None and least + second + third <= room:
            return None
        partner = max((n for n in others if n <= room - k and spare(n, k) > 0), default=None)
        # No fitting pair may have a shorter piece above the partner.
        rival = max((n for n in others if n <= room // 2 and (spare(n, n) > 0 or any(
            n < m <= room - n for m in others))), default=0)
        return (j, k, partner) if partner is not None and rival <= partner else None

    def _best_fit(self) -> None:
        """Best-fit decreasing on the counts, many equal sequences at a time."""
        rooms: list[tuple[int, int, int]] = []  # (room, first sequence, how many)
        for length in sorted(self.left, reverse=True):
            while self.left[length]:
                at = bisect_right(rooms, (length,))
                if at == len(rooms):  # nothing fits: open new sequences
                    each = self.capacity // length
                    rooms.append((self.capacity, self.sequences, -(-self.left[length] // each)))
                    self.sequences += rooms[-1][2]
                    continue
                room, first, many = rooms.pop(at)
                each = room // length
                full = min(many, self.left[length] // each)
                offset = self.capacity - room
                if full:
                    self._place(length, full * each, first, offset, each)
                    if room - each * length:
                        insort(rooms, (room - each * length, first, full))
                rest = self.left[length] if full < many else 0
                if rest:
                    self._place(length, rest, first + full, offset, rest)
                    insort(rooms, (room - rest * length, first + full, 1))
                if many - full - (rest > 0) > 0:
                    insort(rooms, (room, first + full + (rest > 0), many - full - (rest > 0)))

    def tables(self) -> dict[int, np.ndarray]:
        return {n: np.array(e, np.int64) for n, e in self.entries.items() if e}


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length, ...).

    Every piece is placed, gapless from offset 0.  An empty table gives an
    empty result.
    """
    spark, columns = pieces.sparkSession, pieces.columns
    pieces = materialize(pieces, "pieces")
    plan = Plan({r.length: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity)
    tables = spark.sparkContext.broadcast(plan.tables())
    # Pieces of one length are numbered within hashed groups, and the groups'
    # counts give each group its first number: no length meets in one task.
    groups = 4 * shuffle_partitions(spark)
    spread = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    firsts = spread.groupBy("length", "part").count().select(
        "length", "part",
        (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("first"))
    ranked = spread.withColumn("rank", F.row_number().over(
        Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1)
    numbered = ranked.join(materialize(firsts, "first-numbers"), ["length", "part"]) \
        .withColumn("rank", F.col("rank") + F.col("first")).select(*columns, "rank")

    def run(batches):
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequence, offset = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            for n in np.unique(lengths):
                rows = np.flatnonzero(lengths == n)
                entries = tables.value[int(n)]
                found = entries[np.searchsorted(entries[:, 0], ranks[rows], "right") - 1]
                inside = ranks[rows] - found[:, 0]
                sequence[rows] = found[:, 2] + inside // found[:, 4]
                offset[rows] = found[:, 3] + inside % found[:, 4] * n
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(sequence), pa.array(offset)],
                [*columns, "sequence_id", "offset"])

    schema = ", ".join(f"{c} {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long"
    return numbered.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenise and pack a document table into sequences of 1,024 tokens."""
    vocabulary = tokenizer_file(docs.sparkSession, TOKENIZER, tokenizer_folder)
    return pack(token_pieces(docs, vocabulary, with_ids=with_ids))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(table(spark, folder, "documents"))
