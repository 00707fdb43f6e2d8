"""Passages that repeat across documents, found with suffix arrays and removed.

A byte goes when a string of 50 bytes that covers it also starts in a document
with a smaller id.  No machine can sort all suffixes of a large corpus, so the
work is dealt out by content:

1. Texts are written once as compressed blocks of whole documents.
2. Every 50-byte window is named by its minimizer, the smallest hash among its
   16-byte strings.  Equal windows have equal minimizers.  Neighbouring windows
   with one minimizer form a run, about 19 windows long.
3. Minimizers decide where runs meet.  A run whose exact content stands in a
   smaller document is covered at once; one that shares its minimizer with
   different runs may match in part and goes on; all others are unique.
4. The runs that go on, a few percent of the text, are sorted as an enhanced
   suffix array.  A stack scan of its common prefixes builds the interval tree;
   intervals preceded by different bytes are the maximal repeats, with all
   their occurrences.

All windows of a repeat share the minimizer that dealt them out, so no match
across tasks is lost.  A phrase that very many texts hold beside other words
would bring all its runs to one task.  Such runs are taken apart, and a hash of
all 50 bytes deals out each window, so equal windows still meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegrove.llm.tables import id_and_text, small_batches, table, utf8
from rulegrove.session import materialize

WINDOW = 50
SEED = 16
RUN_WINDOWS = WINDOW - SEED + 1
LONGEST_RUN = WINDOW + RUN_WINDOWS - 1
BLOCK_BYTES = 4 << 20
# Text bytes whose runs meet in one task.
BUCKET_BYTES = 24 << 20
# Different runs of one minimizer that are sorted together, at most.
MOST_RUNS = 10_000
# Stands for all runs of a minimizer that has too many in one block to list them.
CROWDED = np.uint64(1)

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xBF58476D1CE4E5B9))


def _squeeze(data: bytes) -> bytes:
    """Compress text strongly: it is written once and shuffled twice."""
    return pa.Codec("zstd", compression_level=6).compress(data, asbytes=True)


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x *= _C
    x ^= x >> np.uint64(29)
    return x


def _seed_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from each position on."""
    n = len(data) - SEED + 1
    words = np.ndarray((n + 8,), "<u8", data, strides=(1,))
    return _mix(words[:n] * _A + _mix(words[8:] * _B))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    rest = width - step
    return np.minimum(x[:len(x) - rest], x[rest:]) if rest else x


def window_runs(data: np.ndarray, ends: np.ndarray, piece: int = 1 << 16) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimizer: (start, windows, minimizer, content, document).

    ``data`` holds texts back to back, ``ends`` where each ends.  A run never
    leaves its text and has at most 35 windows.  Works on pieces of whole texts
    that fit a processor's cache.
    """
    found: list[tuple[np.ndarray, ...]] = []
    first_doc, base = 0, 0
    while first_doc < len(ends):
        last_doc = min(max(int(np.searchsorted(ends, base + piece, "right")), first_doc + 1), len(ends))
        stop = int(ends[last_doc - 1])
        if stop - base >= WINDOW:
            seeds = _seed_hashes(data[base:stop])
            low = _sliding_min(seeds, RUN_WINDOWS)
            inside = ends[first_doc:last_doc] - base
            crossing = np.zeros(stop - base + 1, np.int32)
            starts = np.concatenate([[0], inside[:-1]])
            np.add.at(crossing, np.maximum(inside - WINDOW + 1, starts), 1)
            np.add.at(crossing, inside, -1)
            whole = np.cumsum(crossing)[:len(low)] == 0
            change = np.ones(len(low) + 1, bool)
            change[1:-1] = (low[1:] != low[:-1]) | (whole[1:] != whole[:-1])
            at = np.flatnonzero(change)
            count = np.diff(at)
            at, count = at[:-1][whole[at[:-1]]], count[whole[at[:-1]]]
            parts = -(-count // RUN_WINDOWS)  # repetitive text keeps one minimizer for long
            if len(parts) and parts.max() > 1:
                nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                at = np.repeat(at, parts) + RUN_WINDOWS * nth
                count = np.minimum(np.repeat(count, parts) - RUN_WINDOWS * nth, RUN_WINDOWS)
            last = at + count - 1 + WINDOW - SEED
            content = _mix(seeds[at] + count.astype(np.uint64) * _A)
            for step in (16, 32, 48, 64):
                content = _mix(content * _B + seeds[np.minimum(at + step, last)])
            content = _mix(content * _B + seeds[last])
            found.append((at + base, count, _mix(low[at] * _A), content,
                          np.searchsorted(inside, at, "right") + first_doc))
        first_doc, base = last_doc, stop
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none.astype(np.uint64), none
    return tuple(np.concatenate(x) for x in zip(*found))


def text_blocks(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) as blocks of whole texts, sorted by id inside."""
    def run(batches):
        part, n = TaskContext.get().partitionId(), 0
        held: list[tuple[int, bytes]] = []

        def block():
            held.sort(key=lambda x: x[0])
            data = b"".join(text for _, text in held)
            ids = np.array([doc for doc, _ in held], np.int64)
            ends = np.cumsum([len(text) for _, text in held], dtype=np.int64)
            held.clear()
            return pa.RecordBatch.from_pydict({
                "block": pa.array([(part << 32) + n], pa.int64()), "n_bytes": pa.array([len(data)], pa.int64()),
                "ids": [ids.tobytes()], "ends": [ends.tobytes()],
                "data": [_squeeze(data)]})

        size = 0
        for batch in small_batches(batches):
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                held.append((doc, utf8(text)))
                size += len(held[-1][1])
                if size >= BLOCK_BYTES:
                    yield block()
                    n, size = n + 1, 0
        if held:
            yield block()

    return docs.mapInArrow(run, "block long, n_bytes long, ids binary, ends binary, data binary")


class _Block:
    """One block unpacked, and its distinct runs in the order all tasks use."""

    def __init__(self, ids: bytes, ends: bytes, data: bytes) -> None:
        self.ids, self.ends = np.frombuffer(ids, np.int64), np.frombuffer(ends, np.int64)
        self.bytes = pa.decompress(data, int(self.ends[-1]), "zstd", asbytes=True)
        self.data = np.frombuffer(self.bytes, np.uint8)

    def deal(self, buckets: int, listed: int) -> Iterator[tuple[int, slice]]:
        """Sort the runs; yield each bucket with its slice of the distinct runs.

        A minimizer with more than ``listed`` distinct runs counts as one.
        """
        start, count, key, content, doc = window_runs(self.data, self.ends)
        # 48 bits decide where runs meet and 48 more whether those that meet are equal.
        key, content = key & ~np.uint64(0xFFFF), content & ~np.uint64(0xFFFF)
        order = np.lexsort((content, key))
        self.start, self.count, self.key, self.content, self.doc = (
            x[order] for x in (start, count, key, content, doc))
        new_key = np.ones(len(order), bool)
        new_key[1:] = self.key[1:] != self.key[:-1]
        new = new_key.copy()
        new[1:] |= self.content[1:] != self.content[:-1]
        nth_key = np.cumsum(new_key) - 1
        crowded = (np.bincount(nth_key, new) > listed)[nth_key]
        self.content[crowded] = CROWDED
        new = np.where(crowded, new_key, new)
        self.first = np.flatnonzero(new)  # the smallest document of each distinct run
        self.group = np.cumsum(new) - 1
        where = (self.key[self.first] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        edges = np.flatnonzero(np.diff(where, prepend=-1, append=-1) != 0) if len(where) else []
        for a, b in zip(edges[:-1], edges[1:]):
            yield int(where[a]), slice(int(a), int(b))

    def windows(self, runs: np.ndarray) -> tuple[np.ndarray, ...]:
        """The windows of some runs: (key, start, document, bytes, whether a smaller document here has it)."""
        count = self.count[runs]
        start = np.repeat(self.start[runs] - np.cumsum(count) + count, count) + np.arange(count.sum())
        doc = self.ids[np.repeat(self.doc[runs], count)]
        words = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        key = np.zeros(len(start), np.uint64)
        for step in (0, 8, 16, 24, 32, 40, WINDOW - 8):
            key = _mix(key * _B + words[start + step] * _A)
        order = np.lexsort((doc, key))
        key, start, doc = key[order], start[order], doc[order]
        text = np.lib.stride_tricks.sliding_window_view(self.data, WINDOW)[start]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1]).any(1)
        return key, start, doc, text, doc > doc[new][np.cumsum(new) - 1]


def _planes(x: np.ndarray) -> bytes:
    """Integers byte by byte, lowest first, which compresses what they share."""
    return pa.compress(np.ascontiguousarray(x.view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def _unplanes(x: bytes, n: int, kind: type) -> np.ndarray:
    flat = np.frombuffer(pa.decompress(x, 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(8, n).T).view(kind)[:, 0]


def _announce(blocks: DataFrame, buckets: int, listed: int) -> DataFrame:
    """Each block's distinct runs, for the bucket of their minimizers."""
    def run(batches):
        for row in (r for b in batches for r in b.to_pylist()):
            block = _Block(row["ids"], row["ends"], row["data"])
            rows = []
            for bucket, part in block.deal(buckets, listed):
                at = block.first[part]
                rows.append({"bucket": bucket, "block": row["block"], "n": len(at), "key": _planes(np.diff(block.key[at], prepend=np.uint64(0))),
                             "content": _planes(block.content[at]), "doc": _planes(block.ids[block.doc[at]])})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("n", pa.int64()), ("key", pa.binary()),
                        ("content", pa.binary()), ("doc", pa.binary())])
    return blocks.select("block", "ids", "ends", "data").mapInArrow(
        run, "bucket long, block long, n long, key binary, content binary, doc binary")


def _compare_contents(met: pa.Table, most_runs: int) -> pa.Table:
    """Tell each block which of its runs are covered (1) or may match in part.

    Those are compared as runs (2), or window by window (3) where more than
    ``most_runs`` would meet.
    """
    n = met["n"].to_numpy()
    key, content, doc = (
        np.concatenate([_unplanes(x, m, kind) for x, m in zip(met[c].to_pylist(), n)])
        for c, kind in (("key", np.uint64), ("content", np.uint64), ("doc", np.int64)))
    edges = np.concatenate([[0], np.cumsum(n)])
    for a, b in zip(edges[:-1], edges[1:]):  # sorted keys travel as differences
        np.cumsum(key[a:b], out=key[a:b])
    order = np.lexsort((doc, content, key))
    k, c, d = key[order], content[order], doc[order]
    new_key = np.ones(len(k), bool)
    new_key[1:] = k[1:] != k[:-1]
    new_run = new_key.copy()
    new_run[1:] |= c[1:] != c[:-1]
    runs = np.flatnonzero(new_run)
    owner = d[runs]
    keys = np.flatnonzero(new_key[runs])  # first distinct run of each minimizer
    several = np.minimum.reduceat(owner, keys) != np.maximum.reduceat(owner, keys)
    many = np.diff(np.append(keys, len(runs)))
    crowded = (many > most_runs) | np.logical_or.reduceat(c[runs] == CROWDED, keys)
    unsure = np.repeat(np.where(crowded, 3, np.where(several, 2, 0)), many)
    run_of = np.cumsum(new_run) - 1
    flags = np.empty(len(k), np.uint8)
    flags[order] = np.where((owner[run_of] < d) & (c != CROWDED), 1, unsure[run_of])
    return pa.table({"block": met["block"], "bucket": met["bucket"],
                     "flags": pa.array([flags[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())})


def maximal_repeats(prefixes: list[int], left: list[int], docs: list[int]) -> list[tuple[int, int, int, int]]:
    """Maximal repeats of a suffix array: (first, last, length, smallest document).

    ``prefixes[i]`` is what suffixes i-1 and i have in common, 0 where that is
    too short to count.  ``left[i]`` is the byte before suffix i, -1 if it has
    none.  The stack holds the open intervals from the root down; one that
    closes is maximal when its suffixes have different bytes on the left.
    """
    found = []
    stack: list[list[int]] = []  # length, first suffix, common left byte or -1, smallest document
    for i in range(1, len(prefixes) + 1):
        height = prefixes[i] if i < len(prefixes) else 0
        first, before, low = i - 1, left[i - 1], docs[i - 1]
        while stack and stack[-1][0] >= height:
            top = stack[-1]
            if top[2] != before:
                top[2] = -1
            if low < top[3]:
                top[3] = low
            if top[0] == height:
                break
            stack.pop()
            if top[2] < 0:
                found.append((top[1], i - 1, top[0], top[3]))
            first, before, low = top[1], top[2], top[3]
        if height and (not stack or stack[-1][0] < height):
            stack.append([height, first, before, low])
    return found


def covered_suffixes(texts: list[bytes], docs: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, offset, length) of every repeat that also starts in a smaller document.

    ``windows`` says how many suffixes of each text, from its start on, have
    50 bytes or more.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join(texts) + bytes(LONGEST_RUN), np.uint8)
    text = np.repeat(np.arange(len(texts)), windows)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    size = lengths[text] - offset
    begin = begins[text] + offset
    suffixes = np.lib.stride_tricks.sliding_window_view(data, LONGEST_RUN)[begin]
    suffixes[np.arange(LONGEST_RUN) >= size[:, None]] = 0
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{LONGEST_RUN}")[:, 0], kind="stable")
    differ = suffixes[order[1:]] != suffixes[order[:-1]]
    common = np.where(differ.any(1), differ.argmax(1), LONGEST_RUN)
    common = np.minimum(common, np.minimum(size[order[1:]], size[order[:-1]]))
    prefixes = np.concatenate([[0], np.where(common >= WINDOW, common, 0)])
    shared = np.flatnonzero((prefixes > 0) | np.append(prefixes[1:] > 0, False))
    order, prefixes = order[shared], prefixes[shared]
    left = np.where(offset[order] > 0, data[begin[order] - 1].astype(np.int64), -1)
    doc = docs[text[order]]
    repeats = np.array(maximal_repeats(prefixes.tolist(), left.tolist(), doc.tolist()), np.int64).reshape(-1, 4)
    many = repeats[:, 1] - repeats[:, 0] + 1
    nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    member = np.repeat(repeats[:, 0], many) + nth
    later = doc[member] > np.repeat(repeats[:, 3], many)
    length = np.zeros(len(order), np.int64)
    np.maximum.at(length, member[later], np.repeat(repeats[:, 2], many)[later])
    hit = np.flatnonzero(length)
    return text[order[hit]], offset[order[hit]], length[hit]


def _match_parts(met: pa.Table) -> pa.Table:
    """Suffix arrays over the runs of one bucket, a few minimizers at a time."""
    key = np.concatenate([np.frombuffer(x, np.uint64) for x in met["key"].to_pylist()])
    place = np.concatenate([np.frombuffer(x, np.int64) for x in met["place"].to_pylist()]).reshape(-1, 3)
    n = np.fromiter((len(x) // 8 for x in met["key"].to_pylist()), np.int64)
    origin = np.repeat(np.arange(len(n)), n)
    data = b"".join(pa.decompress(x, int(s), "zstd", asbytes=True)
                    for x, s in zip(met["data"].to_pylist(), met["size"].to_pylist()))
    ends = np.cumsum(place[:, 2] + WINDOW - 1)
    order = np.argsort(key, kind="stable")
    sizes = np.cumsum(place[order, 2])
    change = np.append(np.flatnonzero(key[order][1:] != key[order][:-1]) + 1, len(order))
    spans: dict[int, list[np.ndarray]] = {}
    a = 0
    while a < len(order):
        goal = (sizes[a - 1] if a else 0) + 100_000
        b = int(change[min(np.searchsorted(change, max(np.searchsorted(sizes, goal), a + 1)), len(change) - 1)])
        rows = order[a:b]
        texts = [data[e - m - WINDOW + 1:e] for e, m in zip(ends[rows].tolist(), place[rows, 2].tolist())]
        text, offset, length = covered_suffixes(texts, place[rows, 0], place[rows, 2])
        start = place[rows[text], 1] + offset
        for o in np.unique(origin[rows[text]]):
            mine = origin[rows[text]] == o
            spans.setdefault(int(o), []).append(np.stack([start[mine], start[mine] + length[mine]], 1))
        a = b
    blocks = met["block"].to_pylist()
    return pa.table({"block": pa.array([blocks[o] for o in spans], pa.int64()),
                     "spans": pa.array([np.concatenate(x).tobytes() for x in spans.values()], pa.binary())})


def _select_runs(buckets: int, listed: int):
    """From a block and its flags: covered spans, and the runs to compare in part."""
    def select(blocks: pa.Table, flags: pa.Table) -> pa.Table:
        rows = []
        told = dict(zip(flags["bucket"].to_pylist(), flags["flags"].to_pylist()))
        for row in blocks.to_pylist():
            block = _Block(row["ids"], row["ends"], row["data"])
            parts = list(block.deal(buckets, listed))
            if not parts:
                continue
            flag = np.frombuffer(b"".join(told[bucket] for bucket, _ in parts), np.uint8)
            owner = block.ids[block.doc[block.first]][block.group]
            mine = (block.ids[block.doc] == owner) | (block.content == CROWDED)
            covered = (flag[block.group] == 1) | ~mine
            spans = np.stack([block.start[covered], block.start[covered] + block.count[covered] + WINDOW - 1], 1)
            crowded = np.flatnonzero((flag[block.group] == 3) & mine)
            for a in range(0, len(crowded), MOST_RUNS):
                key, start, doc, text, again = block.windows(crowded[a:a + MOST_RUNS])
                spans = np.concatenate([spans, np.stack([start[again], start[again] + WINDOW], 1)])
                key, start, doc, text = key[~again], start[~again], doc[~again], text[~again]
                # Sorted keys put the windows of each bucket side by side.
                where = (key >> np.uint64(32)) * np.uint64(4 * buckets) >> np.uint64(32)
                edges = np.flatnonzero(np.diff(where, prepend=-1, append=-1) != 0)
                for b, c in zip(edges[:-1], edges[1:]):
                    place = np.stack([doc[b:c], start[b:c], np.ones(c - b, np.int64)], 1)
                    rows.append({"block": row["block"], "bucket": buckets + int(where[b]), "key": key[b:c].tobytes(),
                                 "place": place.tobytes(), "size": text[b:c].size, "data": _squeeze(text[b:c].tobytes())})
            spans = spans[np.argsort(spans[:, 0])]
            if len(spans):  # neighbours overlap: keep whole stretches
                new = np.ones(len(spans), bool)
                new[1:] = spans[1:, 0] > np.maximum.accumulate(spans[:, 1])[:-1]
                at = np.flatnonzero(new)
                spans = np.stack([spans[at, 0], np.maximum.reduceat(spans[:, 1], at)], 1)
                rows.append({"block": row["block"], "spans": spans.tobytes()})
            unsure = (flag[block.group] == 2) & mine
            for bucket, part in parts:
                a = block.first[part.start]
                b = block.first[part.stop] if part.stop < len(block.first) else len(block.group)
                at = np.flatnonzero(unsure[a:b]) + a
                if len(at):
                    text = b"".join(block.bytes[s:s + m + WINDOW - 1]
                                    for s, m in zip(block.start[at].tolist(), block.count[at].tolist()))
                    place = np.stack([block.ids[block.doc[at]], block.start[at], block.count[at]], 1)
                    rows.append({"block": row["block"], "bucket": bucket, "key": block.key[at].tobytes(),
                                 "place": place.tobytes(), "size": len(text),
                                 "data": _squeeze(text)})
        return pa.Table.from_pylist(rows, schema)

    schema = pa.schema([("block", pa.int64()), ("spans", pa.binary()), ("bucket", pa.int64()), ("key", pa.binary()),
                        ("place", pa.binary()), ("size", pa.int64()), ("data", pa.binary())])
    return select


def matching_runs(blocks: DataFrame, most_runs: int = MOST_RUNS) -> DataFrame:
    """Covered ``spans`` of each block, and by ``bucket`` the runs that may match in part."""
    total, n_blocks = blocks.agg(F.coalesce(F.sum("n_bytes"), F.lit(0)), F.count("*")).first()
    buckets = total // BUCKET_BYTES + 1
    # What all blocks together list of one minimizer stays bounded too.
    listed = max(1, 200 * most_runs // max(1, n_blocks))

    def compare(met: pa.Table) -> pa.Table:
        return _compare_contents(met, most_runs)

    flags = _announce(blocks, buckets, listed).groupBy("bucket").applyInArrow(
        compare, "block long, bucket long, flags binary")
    return materialize(
        blocks.select("block", "ids", "ends", "data").groupBy("block").cogroup(flags.groupBy("block")).applyInArrow(
            _select_runs(buckets, listed),
            "block long, spans binary, bucket long, key binary, place binary, size long, data binary"),
        "run-matches")


def repeated_spans(blocks: DataFrame, most_runs: int = MOST_RUNS) -> DataFrame:
    """(block, spans): byte ranges, as pairs of longs, that smaller documents hold too."""
    chosen = matching_runs(blocks, most_runs)
    parts = chosen.where("bucket is not null").groupBy("bucket").applyInArrow(_match_parts, "block long, spans binary")
    return chosen.where("spans is not null").select("block", "spans").union(parts)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    with_text: bool = True) -> DataFrame:
    """One row per document without the passages that smaller documents hold.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 and, if asked for,
    the remaining ``text`` with ``text_hash``, a hash of the text as it was.
    NULL and texts under 50 bytes lose nothing; copies lose all but the first.
    Rows with one id never take from each other.  A character cut in two by a
    byte range is left out of ``text``.  An empty table gives an empty result.
    """
    blocks = materialize(text_blocks(id_and_text(docs, id_col, text_col)), "text-blocks")

    def cut(block: pa.Table, spans: pa.Table) -> pa.Table:
        rows = []
        for row in block.to_pylist():
            whole = _Block(row["ids"], row["ends"], row["data"])
            change = np.zeros(len(whole.data) + 1, np.int32)
            for found in spans["spans"].to_pylist():
                pairs = np.frombuffer(found, np.int64).reshape(-1, 2)
                np.add.at(change, pairs[:, 0], 1)
                np.add.at(change, pairs[:, 1], -1)
            gone = np.cumsum(change)[:-1] > 0
            a = 0
            for doc, b in zip(whole.ids.tolist(), whole.ends.tolist()):
                mask = gone[a:b]
                kept = whole.data[a:b][~mask].tobytes() if mask.any() else whole.bytes[a:b]
                out = {"doc_id": doc, "n_bytes": b - a, "n_removed": b - a - len(kept),
                       "n_spans": int(mask[:1].sum() + (mask[1:] & ~mask[:-1]).sum()),
                       "kept_sha256": hashlib.sha256(kept).hexdigest()}
                if with_text:
                    out["text"] = kept.decode("utf-8", "ignore")
                    out["text_hash"] = int(np.uint64(xxhash.xxh64_intdigest(whole.bytes[a:b], 42)).view(np.int64))
                rows.append(out)
                a = b
        return pa.Table.from_pylist(rows, schema)

    columns = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
               ("kept_sha256", pa.string()), ("text", pa.string()), ("text_hash", pa.int64())]
    schema = pa.schema(columns if with_text else columns[:5])
    return blocks.select("block", "ids", "ends", "data").groupBy("block").cogroup(
        repeated_spans(blocks).groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
             + ", text string, text_hash long" * with_text)


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns, with repeated passages cut from their text."""
    cut = without_repeats(docs, id_col, text_col).where("n_removed > 0") \
        .select(F.col("doc_id").alias("_cut_id"), F.col("text_hash").alias("_cut_hash"), F.col("text").alias("_cut_text")) \
        .dropDuplicates(["_cut_id", "_cut_hash"])
    was = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    return docs.join(cut, (docs[id_col] == cut["_cut_id"]) & (was == cut["_cut_hash"]), "left") \
        .withColumn(text_col, F.coalesce("_cut_text", text_col)).select(docs.columns)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what is left after repeated passages are removed."""
    return without_repeats(table(spark, folder, "documents"), with_text=False)
