"""Main text of web pages: a recurrent network labels every text block.

A page is read as the sequence of its text blocks.  Each block is described by
its path of tags and classes and by its words, both hashed to fixed vectors.
A bidirectional LSTM, written and trained in numpy, reads the whole sequence
before it labels any block, so that a block is judged by what stands around it.
"""

from __future__ import annotations

import html
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegrove.llm.tables import small_batches, table

PATH_SIZE, WORD_SIZE, HIDDEN = 64, 12, 16
# Pages that the network is fitted on, at most; each gives three sequences.
TRAINING_PAGES = 200
# Blocks that one training sequence keeps, at most: half from each end.
TRAINING_BLOCKS = 60

# What stands in a tag after its name.  A tag with an unclosed quote ends at its first >.
_REST = r"(?:(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?=>)|[^>]*)"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/]){_REST}(?<=/)>"
    rf"|<(script|style|noscript|template|svg|iframe|textarea|select)(?=[\s/>]){_REST}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({_REST})(?:>|\Z)|<[!?][^>]*>|([^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPLIT = re.compile(r"[^a-z0-9]+")
# Elements that stand inside a line and never end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that a following one of the same kind closes.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
# Words in tag names, classes and ids that tell what a region is for.
MAIN_WORDS = frozenset("article main content post entry story body text".split())
OTHER_WORDS = frozenset("head title nav menu header footer aside sidebar banner notice cookie consent promo form share "
                        "social related breadcrumb newsletter subscribe popup".split())
# Regions that never hold main text, whatever stands inside them.
FOREIGN_WORDS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored comment comments reply "
                          "replies respond responses discussion".split())
# Elements that hold only a line or paragraph, and what a made-up region may hold.
LEAVES = frozenset("p li h1 h2 h3 h4 h5 h6".split())
INNER_PATHS = ((), ("p",), ("h2",), ("ol", "li"), ("div", "p"), ("article", "p"))


def page_blocks(page: str | None) -> list[tuple[tuple[str, ...], str]]:
    """(path, text) of each block that has text, in page order.

    A path lists the open elements with their classes and ids.  Character
    references are decoded and white space is one space.  Comments, scripts
    and other elements that show no text are left out.
    """
    blocks: list[tuple[tuple[str, ...], str]] = []
    open_: list[tuple[str, str]] = []
    text: list[str] = []

    def close() -> None:
        if text:
            line = " ".join(html.unescape("".join(text)).split())
            if line:
                blocks.append((tuple(name for _, name in open_), line))
            text.clear()

    for match in _TOKEN.finditer(page or ""):
        ending, tag, attributes, plain = match.group(2, 3, 4, 5)
        if plain:
            text.append(plain)
        elif tag:
            tag = tag.lower()
            if tag in INLINE:
                if tag == "br":
                    text.append(" ")
                continue
            close()
            if ending:
                at = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag), None)
                if at is not None:
                    del open_[at:]
            elif tag not in VOID:
                if open_ and (open_[-1][0] == tag and tag in SIBLINGS or open_[-1][0] == "p"):
                    open_.pop()
                names = " ".join("".join(n) for n in _NAMES.findall(attributes)) if attributes else ""
                open_.append((tag, f"{tag} {names}".lower()))
    close()
    return blocks


@lru_cache(100_000)
def _hashed(word: str, size: int) -> np.ndarray:
    """A fixed random vector for a word, from its checksum."""
    return np.random.default_rng(zlib.crc32(word.encode("utf-8", "replace"))).normal(0, 1, size)


@lru_cache(10_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    names = {n for part in path for n in _SPLIT.split(part) if n and n not in ("html", "body")}
    return sum((_hashed(n, PATH_SIZE) for n in sorted(names)), np.zeros(PATH_SIZE)) / max(1, len(names)) ** 0.5


def block_vector(path: tuple[str, ...], text: str) -> np.ndarray:
    words = text.split()
    seen = np.bincount([zlib.crc32(w.encode("utf-8", "replace")) % WORD_SIZE for w in words], minlength=WORD_SIZE)
    return np.concatenate([_path_vector(path), seen / len(words), [min(len(words), 100) / 50, 1.0]])


N_INPUTS = PATH_SIZE + WORD_SIZE + 2


class BlockLabeller:
    """A bidirectional LSTM with one output: is this block main text?"""

    def __init__(self, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.cells = [rng.normal(0, 0.15, (N_INPUTS + HIDDEN, 4 * HIDDEN)) for _ in range(2)]
        self.out = rng.normal(0, 0.1, 2 * HIDDEN + 1)

    @staticmethod
    def _read(weights: np.ndarray, x: np.ndarray, on: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each block of (pages, blocks, inputs); padding keeps them."""
        state = cell = np.zeros((len(x), HIDDEN))
        states, trace = np.zeros((*x.shape[:2], HIDDEN)), []
        for t in range(x.shape[1]):
            inputs = np.concatenate([x[:, t], state], 1)
            gates = inputs @ weights
            let_in, forget, show = (1 / (1 + np.exp(-gates[:, i * HIDDEN:(i + 1) * HIDDEN])) for i in range(3))
            new = np.tanh(gates[:, 3 * HIDDEN:])
            mask = on[:, t, None]
            after = mask * (forget * cell + let_in * new) + (1 - mask) * cell
            shown = np.tanh(after)
            trace.append((inputs, let_in, forget, show, new, cell, shown, mask))
            state, cell = mask * show * shown + (1 - mask) * state, after
            states[:, t] = state
        return states, trace

    @staticmethod
    def _learn(weights: np.ndarray, trace: list, error: np.ndarray) -> np.ndarray:
        """Gradient of the weights, by back-propagation through all blocks."""
        grad = np.zeros_like(weights)
        d_state = d_cell = np.zeros((len(error), HIDDEN))
        for t in range(len(trace) - 1, -1, -1):
            inputs, let_in, forget, show, new, cell, shown, mask = trace[t]
            d_state = d_state + error[:, t]
            live = d_state * mask
            d_after = d_cell + live * show * (1 - shown**2)
            moved = d_after * mask
            gates = np.concatenate([
                moved * new * let_in * (1 - let_in), moved * cell * forget * (1 - forget),
                live * shown * show * (1 - show), moved * let_in * (1 - new**2)], 1)
            grad += inputs.T @ gates
            d_cell = moved * forget + d_after * (1 - mask)
            d_state = d_state * (1 - mask) + (gates @ weights.T)[:, N_INPUTS:]
        return grad

    def scores(self, x: np.ndarray, on: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, first = self._read(self.cells[0], x, on)
        back, second = self._read(self.cells[1], x[:, ::-1], on[:, ::-1])
        both = np.concatenate([ahead, back[:, ::-1], np.ones((*x.shape[:2], 1))], 2)
        return both @ self.out, both, first, second

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], steps: int = 200, batch: int = 48,
            rate: float = 0.02, seed: int = 3) -> BlockLabeller:
        rng = np.random.default_rng(seed)
        params = [*self.cells, self.out]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        for step in range(1, steps + 1):
            rows = rng.choice(len(pages), min(batch, len(pages)), replace=False)
            x, on = _padded([pages[i] for i in rows])
            y = np.zeros(on.shape)
            for i, row in enumerate(rows):
                y[i, :len(labels[row])] = labels[row]
            score, both, first, second = self.scores(x, on)
            error = (1 / (1 + np.exp(-score)) - y) * on / on.sum()
            back = error[..., None] * self.out[:-1]
            grads = [self._learn(self.cells[0], first, back[..., :HIDDEN]),
                     self._learn(self.cells[1], second, back[:, ::-1, HIDDEN:]),
                     np.einsum("nt,nth->h", error, both)]
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self

    def main_blocks(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text.

        Pages of like length are read together, at most 20,000 blocks at a time.
        """
        found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            many = max(1, min(len(order), 20_000 // len(pages[order[-1]])))
            group, order = order[-many:], order[:-many]
            x, on = _padded([pages[i] for i in group])
            score = self.scores(x, on)[0]
            for row, i in zip(score, group):
                found[i] = row[:len(pages[i])] > 0
        return found


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    length = max(map(len, pages))
    x, on = np.zeros((len(pages), length, N_INPUTS)), np.zeros((len(pages), length))
    for i, page in enumerate(pages):
        x[i, :len(page)], on[i, :len(page)] = page, 1
    return x, on


def region_label(path: tuple[str, ...]) -> bool:
    """The training label: the innermost telling region is a main one, and none is an advert or a discussion."""
    regions = [set(_SPLIT.split(part)) for part in path if part.split()[0] not in ("html", "body")]
    if any(names & FOREIGN_WORDS for names in regions):
        return False
    telling = [not names & OTHER_WORDS for names in regions if names & (OTHER_WORDS | MAIN_WORDS)]
    return bool(telling) and telling[-1]


def training_sequences(blocks: list[tuple[tuple[str, ...], str]], rng: np.random.Generator):
    """A page's own sequence and two variants of it.

    Variants name the main region in another way and place some of the page's
    short texts in menus, notices, adverts or comments before, inside or after
    it, so that the network meets layouts that the sample lacks.
    """
    yield blocks
    main_names, other_names = sorted(MAIN_WORDS - {"body", "text"}), sorted(OTHER_WORDS | FOREIGN_WORDS)
    for variant in range(2):
        name = f"{rng.choice(['div', 'section', 'main'])} {rng.choice(main_names)}"
        changed = [(tuple(name if variant and part.split()[0] == "article" else part for part in path), text)
                   for path, text in blocks]
        # Some texts stand in their region without a paragraph.
        changed = [(path[:-1] if path and path[-1].split()[0] == "p" and rng.random() < 0.2 else path, text)
                   for path, text in changed]
        for _ in range(int(rng.integers(5, 13))):
            region = str(rng.choice(["nav", "aside", "header", "footer", "form"])) if rng.random() < 0.4 else \
                f"{rng.choice(['div', 'section', 'aside', 'ul'])} {rng.choice(other_names)}"
            inside = [i for i, (path, _) in enumerate(changed) if region_label(path)]
            at = int(rng.choice(inside)) if inside and rng.random() < 0.7 else int(rng.integers(0, len(changed)))
            around = tuple(part for part in changed[at][0] if part.split()[0] not in LEAVES)
            foreign = region.split()[-1] in FOREIGN_WORDS  # only there may an article be no main text
            leaves = INNER_PATHS[int(rng.integers(0, len(INNER_PATHS) - (not foreign)))]
            at += int(rng.integers(0, 2))
            for _ in range(int(rng.integers(1, 3))):
                words = blocks[int(rng.integers(0, len(blocks)))][1].split()
                start = int(rng.integers(0, len(words)))
                changed.insert(at, ((*around, region, *leaves), " ".join(words[start:start + int(rng.integers(2, 30))])))
        yield changed


def fit_block_labeller(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                       training_pages: int = TRAINING_PAGES,
                       training_blocks: int = TRAINING_BLOCKS) -> BlockLabeller | None:
    """Fit on at most ``training_pages`` pages that mark their main region.

    Labels come from the pages' own region names; the sample is fixed by a
    hash of the ids.  Of a page with more than ``training_blocks`` blocks, the
    first and last half of that number are learnt, since regions change there.
    Returns None when no page in the sample marks a main region.
    """
    sample = pages.select(F.col(id_col).alias("page_id")).orderBy(F.xxhash64("page_id"), "page_id").limit(training_pages)
    chosen = pages.select(F.col(id_col).alias("page_id"), F.col(html_col).alias("html")).join(
        F.broadcast(sample), "page_id", "left_semi")

    def run(batches):
        for batch in small_batches(batches):
            rows = []
            for page, text in zip(batch["page_id"].to_pylist(), batch["html"].to_pylist()):
                blocks = page_blocks(text)
                if any(region_label(path) for path, _ in blocks):
                    rng = np.random.default_rng(zlib.crc32(str(page).encode()))
                    for sequence in training_sequences(blocks, rng):
                        half = training_blocks // 2
                        kept = sequence if len(sequence) <= 2 * half else sequence[:half] + sequence[-half:]
                        rows.append((np.stack([block_vector(*b) for b in kept]).tobytes(),
                                     np.array([region_label(p) for p, _ in kept]).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)], ["x", "y"])

    rows = sorted((bytes(r.x), bytes(r.y)) for r in chosen.mapInArrow(run, "x binary, y binary").collect())
    if not rows:
        return None
    return BlockLabeller().fit([np.frombuffer(x).reshape(-1, N_INPUTS) for x, _ in rows],
                               [np.frombuffer(y, bool) for _, y in rows])


def extract(pages: DataFrame, labeller: BlockLabeller | None, id_col: str = "page_id",
            html_col: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: page_id, ``keep`` columns and the main ``text``.

    Blocks of the text are two line breaks apart.

    NULL, empty and textless pages give an empty text, as does every page
    without a labeller.  Repeated rows are each answered, and an empty table
    gives an empty result.  A kept column named ``page_id`` or ``text`` gives
    way to the result's own.
    """
    keep = tuple(c for c in keep if c not in ("page_id", "text"))

    def run(batches):
        for batch in small_batches(batches, 128):
            blocks = [page_blocks(page) for page in batch["_page"].to_pylist()]
            vectors = [np.array([block_vector(*b) for b in page]) for page in blocks]
            main = labeller.main_blocks(vectors) if labeller else [np.zeros(len(b), bool) for b in blocks]
            texts = ["\n\n".join(text for (_, text), kept in zip(page, marks) if kept)
                     for page, marks in zip(blocks, main)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], *(batch[c] for c in keep), pa.array(texts, pa.string())],
                                             ["page_id", *keep, "text"])

    kinds = dict(pages.dtypes)
    return pages.select(F.col(id_col).cast("long").alias("page_id"), *keep, F.col(html_col).alias("_page")) \
        .mapInArrow(run, "page_id long, " + "".join(f"`{c}` {kinds[c]}, " for c in keep) + "text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages")
    return extract(pages, fit_block_labeller(pages), keep=("url",)) \
        .withColumn("n_chars", F.char_length("text").cast("long"))
