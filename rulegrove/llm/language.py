"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the bytes of fixed-length windows, each
filter keeps its largest response in a window, and a softmax layer turns these
into language probabilities.  A text's languages are scored over all its
windows.  The network is trained here, in numpy, on labelled documents.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegrove.llm.tables import id_and_text, small_batches, table, utf8

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
# Labelled documents of each language that the network is fitted on, about.
TRAINING_DOCS = 750
UNKNOWN = "und"

_WORD_CHAR = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether a text has a Unicode letter; ``½`` and ``②`` are none."""
    return any(found[0].isalpha() for found in _WORD_CHAR.finditer(text))


class ByteConvNet:
    """Multi-width byte filters, max pooling, softmax."""

    def __init__(self, languages: list[str], seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        # tables[w][k] holds what a byte at place k adds to each filter of width w.
        self.tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = rng.normal(0, 0.1, (FILTERS * len(WIDTHS) + 1, len(languages))).astype(np.float32)

    def _responses(self, windows: np.ndarray, tables: np.ndarray) -> np.ndarray:
        n = windows.shape[1] - len(tables) + 1
        out = tables[0][windows[:, :n]]
        for k in range(1, len(tables)):
            out += tables[k][windows[:, k:k + n]]
        return out

    def _pool(self, windows: np.ndarray) -> np.ndarray:
        pooled = [self._responses(windows, t).max(1) for t in self.tables]
        return np.concatenate([np.tanh(np.concatenate(pooled, 1)), np.ones((len(windows), 1), np.float32)], 1)

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 128,
            rate: float = 0.02, seed: int = 11) -> ByteConvNet:
        """Adam on cross-entropy; languages are drawn alike often."""
        rng = np.random.default_rng(seed)
        params = [*self.tables, self.dense]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        chance = 1 / np.bincount(labels, minlength=len(self.languages)).clip(1)[labels]
        chance /= chance.sum()
        for step in range(1, steps + 1):
            rows = rng.choice(len(windows), batch, p=chance)
            x, y = windows[rows], labels[rows]
            best = [self._responses(x, t) for t in self.tables]
            at = [r.argmax(1) for r in best]
            pooled = np.tanh(np.concatenate([r.max(1) for r in best], 1))
            hidden = np.concatenate([pooled, np.ones((batch, 1), np.float32)], 1)
            error = _softmax(hidden @ self.dense)
            error[np.arange(batch), y] -= 1
            error /= batch
            back = (error @ self.dense[:-1].T) * (1 - pooled**2)
            grads = []
            for i, t in enumerate(self.tables):  # only the pooled place learns
                grad = np.zeros_like(t)
                mine = back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(len(t)):
                    np.add.at(grad[k], (x[np.arange(batch)[:, None], at[i] + k], np.arange(FILTERS)), mine)
                grads.append(grad)
            grads.append(hidden.T @ error)
            for p, g, (first, second) in zip(params, grads, moments):
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                p -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        return self

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Language probabilities of whole texts, from all their windows.

        Windows lie end to end; the last one ends with the text and overlaps
        the one before it.  Window scores count by the bytes they add.
        """
        owners, weights, windows = [], [], []
        for i, text in enumerate(texts):
            data = np.frombuffer(text, np.uint8)
            whole = len(data) // WINDOW
            windows.append(data[:whole * WINDOW].reshape(-1, WINDOW))
            rest = len(data) - whole * WINDOW
            if rest:
                windows.append(_last_window(data)[None])
            owners.append(np.full(whole + (rest > 0), i))
            weights.append(np.append(np.full(whole, WINDOW), rest)[:whole + (rest > 0)])
        scores = np.zeros((len(texts), len(self.languages)))
        owner, weight, windows = np.concatenate(owners), np.concatenate(weights), np.concatenate(windows)
        for a in range(0, len(windows), 64):
            part = _softmax(self._pool(windows[a:a + 64]) @ self.dense)
            np.add.at(scores, owner[a:a + 64], part * weight[a:a + 64, None])
        return scores / scores.sum(1, keepdims=True).clip(1e-9)


def _last_window(data: np.ndarray) -> np.ndarray:
    """The last 256 bytes; shorter texts are repeated to fill the window."""
    return data[-WINDOW:] if len(data) >= WINDOW else np.resize(np.append(data, np.uint8(32)), WINDOW)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all ids, by checksum, that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def fit_language_net(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     training_docs: int = TRAINING_DOCS) -> ByteConvNet | None:
    """Fit on about ``training_docs`` documents of each language outside the held-out part.

    A rare language gives all it has.  The sample is fixed by a hash of the
    ids; each document gives its middle and its last window.  Returns None when
    no document can be learnt from.
    """
    known = docs.where(F.col(lang_col).isNotNull() & ~held_out(id_col)) \
        .select(F.col(id_col).cast("long").alias("label_id"), F.col(lang_col).alias("label"))
    sample = known.join(known.groupBy("label").count(), "label") \
        .where(F.pmod(F.xxhash64("label_id"), F.lit(1 << 30)) * F.col("count") < training_docs * (1 << 30)) \
        .select("label_id", "label")
    chosen = id_and_text(docs, id_col, text_col).join(
        F.broadcast(sample), F.col("doc_id") == F.col("label_id")).select("text", "label")

    def run(batches):
        for batch in small_batches(batches):
            rows = []
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                data = np.frombuffer(utf8(text), np.uint8)
                if has_letter(text):
                    for part in {len(data), (len(data) + WINDOW) // 2}:
                        rows.append((_last_window(data[:part]).tobytes(), label))
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in rows], pa.binary()), pa.array([x for _, x in rows], pa.string())],
                ["window", "label"])

    rows = sorted(((r.label, bytes(r.window)) for r in chosen.mapInArrow(run, "window binary, label string").collect()))
    if not rows:
        return None
    languages = sorted({label for label, _ in rows})
    return ByteConvNet(languages).fit(
        np.frombuffer(b"".join(w for _, w in rows), np.uint8).reshape(-1, WINDOW),
        np.array([languages.index(label) for label, _ in rows]))


def identify(docs: DataFrame, net: ByteConvNet | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred, score.

    Texts that are NULL or have no letter get ``und`` with score 0, as does
    every text without a network.  Repeated rows are each answered, and an
    empty table gives an empty result.
    """
    def run(batches):
        for batch in small_batches(batches, 256):
            texts = batch["text"].to_pylist()
            known = [i for i, t in enumerate(texts) if net and has_letter(t)]
            languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if known:
                chances = net.predict([utf8(texts[i]) for i in known])
                for i, best, score in zip(known, chances.argmax(1), chances.max(1)):
                    languages[i], scores[i] = net.languages[best], min(float(score), 1.0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out."""
    docs = table(spark, folder, "documents")
    return identify(docs, fit_language_net(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
