"""Byte-pair encoding of whole texts with a prefix table, and decoding.

Each prefix of a text has one encoding, so it has one last token.  The table
of last tokens is filled from left to right: an automaton lists the vocabulary
pieces that end at a position, and the one that may follow the last token of
the prefix before it is the answer.  Two tokens may stand side by side when no
merge across their border would have come before the merges that built them.
The ids are then read off backwards.  Results equal the sentencepiece
library's for BPE models.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from rulegrove.llm.tables import id_and_text, small_batches, table, tokenizer_file

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Entries of a task's word and pair caches before they start anew.
CACHE_LIMIT = 400_000


class PieceEncoder:
    """Encodes with one BPE model whose normaliser only marks spaces.

    Pieces never hold a space mark after another character, nor a line break,
    so texts are encoded word by word; frequent words are encoded once.
    """

    def __init__(self, model: bytes) -> None:
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids = {library.id_to_piece(i): i for i in range(library.get_piece_size())
                    if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        self.score = {piece: library.get_score(i) for piece, i in self.ids.items()}
        if any("\n" in p or re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids):
            raise ValueError("the model has pieces that cross words")
        self.names = {i: piece for piece, i in self.ids.items()}
        self.lengths = [len(self.names.get(i, "")) for i in range(library.get_piece_size())]
        self.digits = [str(i) for i in range(library.get_piece_size())]
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, self.ids[piece])
        self.automaton.make_automaton()
        self.words = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+").findall
        self.known: dict[str, tuple[tuple[int, ...], str]] = {}
        self.older: dict[str, tuple[tuple[int, ...], str]] = {}
        self.pairs: dict[int, bool] = {}
        self.halves: dict[str, tuple[str, str] | None] = {}

    def merge(self, text: str) -> list[str]:
        """Plain BPE: join the best-scored neighbours, leftmost first."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting: list[tuple[float, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts):
                joined = parts[left] + parts[right]
                if joined in self.score:
                    heappush(waiting, (-self.score[joined], left, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while waiting:
            _, at, joined = heappop(waiting)
            right = after[at]
            if parts[at] is None or right == len(parts) or parts[at] + parts[right] != joined:
                continue  # one of the two has been merged since
            parts[at], parts[right] = joined, None
            after[at] = after[right]
            if after[at] < len(parts):
                before[after[at]] = at
            offer(before[at], at)
            offer(at, after[at])
        return [part for part in parts if part is not None]

    def half(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge makes ``piece``; None for one character."""
        if piece not in self.halves:
            parts = list(piece)
            while len(parts) > 2:
                best = max(range(len(parts) - 1),
                           key=lambda i: (self.score.get(parts[i] + parts[i + 1], float("-inf")), -i))
                parts[best:best + 2] = [parts[best] + parts[best + 1]]
            self.halves[piece] = tuple(parts) if len(parts) == 2 else None
        return self.halves[piece]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE leaves the pieces with these ids as they are, side by side.

        Undo their merges from the last one back.  At each moment the parts at
        the border must not have been a better merge than the one undone.
        """
        if len(self.pairs) >= CACHE_LIMIT:
            self.pairs.clear()
        follows = self.pairs[left << 32 | right] = self._may_follow(self.names[left], self.names[right])
        return follows

    def _may_follow(self, left: str, right: str) -> bool:
        undone, on_left = float("-inf"), False
        while True:
            joined = self.score.get(left + right)
            # Of equal scores the leftmost merges first: a merge inside the left
            # part comes before one at the border, one inside the right after it.
            if joined is not None and (joined > undone or joined == undone and not on_left):
                return False
            a, b = self.half(left), self.half(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and self.score[left] < self.score[right]:
                undone, on_left, left = self.score[left], True, a[1]
            else:
                undone, on_left, right = self.score[right], False, b[0]

    def last_pieces(self, word: str) -> list[int]:
        """For each prefix of ``word``, the empty one included, the id of the last piece of its encoding.

        It is -1 where the prefix ends with a character without a piece, which
        nothing merges with.
        """
        last, pairs, lengths = [-1] * (len(word) + 1), self.pairs, self.lengths
        for end, piece in self.automaton.iter(word):
            end += 1
            if last[end] < 0:
                before = last[end - lengths[piece]]
                if before >= 0:
                    follows = pairs.get(before << 32 | piece)
                    if follows is None:
                        follows = self.may_follow(before, piece)
                    if not follows:
                        continue
                last[end] = piece
        return last

    def encode_word(self, word: str) -> tuple[tuple[int, ...], str]:
        """The ids of one word and their decimal form."""
        found = self.known.get(word)
        if found is None:
            found = self.older.get(word)
            if found is None:
                found = self._encode_word(word)
            if len(word) <= 64:
                if len(self.known) >= CACHE_LIMIT // 2:  # only words not met since the last time are forgotten
                    self.known, self.older = {}, self.known
                self.known[word] = found
        return found

    def _encode_word(self, word: str) -> tuple[tuple[int, ...], str]:
        ids: list[int] = []
        if word.startswith(SPACE * 2):  # runs of spaces: equal scores, merged plainly
            for part in self.merge(word):
                ids += [self.ids[part]] if part in self.ids else [self.bytes[b] for b in part.encode()]
        else:
            last, at = self.last_pieces(word), len(word)
            while at:
                piece = last[at]
                if piece >= 0:
                    ids.append(piece)
                    at -= self.lengths[piece]
                else:
                    at -= 1
                    ids += [self.bytes[b] for b in reversed(word[at].encode())]
            ids.reverse()
        return tuple(ids), ",".join([self.digits[i] for i in ids])

    def encode(self, text: str) -> tuple[list[int], str]:
        """The ids of a whole text and their decimal form, joined by commas."""
        if not text:
            return [], ""
        known = self.known.get
        words = [known(w) or self.encode_word(w) for w in self.words(SPACE + text.replace(" ", SPACE))]
        return list(chain.from_iterable(ids for ids, _ in words)), ",".join([form for _, form in words])

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids) if ids else ""


@lru_cache(1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for each Python worker, kept between its tasks."""
    return PieceEncoder(model)


def encode_texts(docs: DataFrame, model, id_col: str = "doc_id", text_col: str = "text",
                 with_ids: bool = True) -> DataFrame:
    """One row per document: doc_id, n_tokens, digests of ids and decoded text.

    ``with_ids`` adds ``ids`` (array<int>) and ``decoded``.  ``model`` is a
    broadcast of the model file.  NULL and empty texts have no ids and decode
    to an empty text.
    """
    def run(batches):
        encoder = _encoder(model.value)
        for batch in small_batches(batches, 128):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids, form = encoder.encode(text)
                decoded = encoder.decode(ids)
                rows.append((doc, len(ids), hashlib.sha256(form.encode()).hexdigest(),
                             hashlib.sha256(decoded.encode()).hexdigest(), *((ids, decoded) if with_ids else ())))
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"][:6 if with_ids else 4]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string()]
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, schema + ", ids array<int>, decoded string" * with_ids)


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return encode_texts(table(spark, folder, "documents"), tokenizer_file(spark, MODEL), with_ids=False)
