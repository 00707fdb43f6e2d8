"""Quality rules: a conditional random field labels lines, content share decides.

Every line of a text gets a few measures.  A linear-chain conditional random
field, trained on documents with a quality label, marks each line as content
or boilerplate; the Viterbi path decides all lines of a text together.  A text
stays when at least half of its word characters stand in content lines and it
passes two base rules on length and repetition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegrove.llm.tables import WHITE_SPACE, id_and_text, small_batches, table, utf8

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
CONTENT_SHARE = 0.5
# Labelled documents of each class that the line model is fitted on, at most.
TRAINING_DOCS = 1000
# Training cuts longer line sequences into chains of this many lines.
CHAIN_LINES = 32

_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_STOPS = b".,;:?"
_MARKS = b"!=~_^{}[]\\/+@"
N_FEATURES = 9


def line_features(line: bytes, seen: bool) -> list[float]:
    """Measures of one line with a word, each from 0 to about 1; the last is 1."""
    n = len(line)

    def share(chars: bytes) -> float:
        return (n - len(line.translate(None, chars))) / n

    words = line.split()
    repeats = sum(map(bytes.__eq__, words, words[1:])) / len(words)
    return [10 * min(share(SYMBOLS), 0.1), share(_UPPER), share(_DIGITS), 5 * min(share(_STOPS), 0.2),
            10 * min(share(_MARKS), 0.1), min(n / len(words), 40) / 40, repeats, float(seen), 1.0]


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside a window of words that the text holds twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(window):
        key = key * np.uint64(0x9E3779B97F4A7C15) + ids[i:i + n]
        key ^= key >> np.uint64(29)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, np.int64)
    covered[:n] += twice
    covered[window:] -= twice
    return int((np.cumsum(covered) > 0).sum())


def measure(text: str | None) -> tuple[tuple[int, int, int, int, int], list[list[float]], list[int]]:
    """Base counts of a text, then features and sizes of its lines with a word."""
    text = text or ""
    data = utf8(text)
    words = data.split()
    white = len(data) - len(data.translate(None, WHITE_SPACE))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    seen: set[bytes] = set()
    features, sizes, duplicates = [], [], 0
    for line in data.split(b"\n"):
        if line.strip(WHITE_SPACE):
            again = line in seen
            duplicates += again
            seen.add(line)
            features.append(line_features(line, again))
            sizes.append(len(line))
    return (len(words), len(text) - white, symbols, duplicates, repeated_words(words)), features, sizes


class LineField:
    """A two-state linear-chain conditional random field (1 is content)."""

    def __init__(self, emission: np.ndarray, transition: np.ndarray) -> None:
        self.emission, self.transition = emission, transition

    @classmethod
    def fit(cls, chains: list[np.ndarray], labels: list[np.ndarray], weight: np.ndarray, steps: int = 300,
            rate: float = 0.1, decay: float = 1e-3) -> LineField:
        """Maximise the likelihood of the labels of all lines, each chain with its weight.

        Adam on the exact gradient: expected counts come from the forward and
        backward recursions over all chains at once.
        """
        length = max(map(len, chains))
        x = np.zeros((len(chains), length, N_FEATURES))
        on = np.zeros((len(chains), length))
        truth = np.zeros((len(chains), length, 2))
        for i, (chain, marks) in enumerate(zip(chains, labels)):
            x[i, :len(chain)], on[i, :len(chain)], truth[i, :len(chain)] = chain, 1, np.eye(2)[marks]
        pairs = on[:, 1:] * on[:, :-1]
        moves = np.einsum("n,nta,ntb->ab", weight, truth[:, :-1], truth[:, 1:])
        params = np.zeros((N_FEATURES + 2, 2))
        first, second = np.zeros_like(params), np.zeros_like(params)
        for step in range(1, steps + 1):
            emit = x @ params[:-2]
            move = params[-2:]
            ahead = np.zeros_like(emit)
            behind = np.zeros_like(emit)
            ahead[:, 0] = emit[:, 0]
            for t in range(1, length):
                following = np.logaddexp(ahead[:, t - 1, :1] + move[0], ahead[:, t - 1, 1:] + move[1]) + emit[:, t]
                ahead[:, t] = np.where(on[:, t, None] > 0, following, ahead[:, t - 1])
            for t in range(length - 2, -1, -1):
                after = emit[:, t + 1] + behind[:, t + 1]
                back = np.logaddexp(after[:, :1] + move[:, 0], after[:, 1:] + move[:, 1])
                behind[:, t] = np.where(on[:, t + 1, None] > 0, back, 0)
            total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
            state = np.exp(ahead + behind - total[:, None, None]) * on[..., None]
            joint = np.exp(ahead[:, :-1, :, None] + move + (emit + behind)[:, 1:, None, :] - total[:, None, None, None])
            joint = joint * pairs[..., None, None]
            grad = np.empty_like(params)
            grad[:-2] = np.einsum("n,ntf,nts->fs", weight, x, truth - state)
            grad[-2:] = moves - np.einsum("n,ntab->ab", weight, joint)
            grad = grad - decay * params
            first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
            params = params + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        return cls(params[:-2], params[-2:])

    def content_lines(self, features: list[list[float]]) -> list[bool]:
        """The Viterbi path: for each line, whether it is content."""
        if not features:
            return []
        emit = (np.array(features) @ self.emission).tolist()
        (m00, m01), (m10, m11) = self.transition.tolist()
        junk, content = emit[0]
        back = []
        for e0, e1 in emit[1:]:
            back.append((content + m10 > junk + m00, content + m11 >= junk + m01))
            junk, content = max(junk + m00, content + m10) + e0, max(junk + m01, content + m11) + e1
        path = [content >= junk]
        for step in reversed(back):
            path.append(step[path[-1]])
        return path[::-1]


def fit_lines(texts: list[np.ndarray], qualities: list[int], seed: int = 3) -> LineField:
    """Fit a field on the line measures of good (1) and bad (0) texts.

    Bad texts hold good lines too, such as a title.  A first model, which sees
    single lines only, finds them.  The field then learns from whole texts and
    from joined passages of both kinds, so that it meets changes between them.
    Each text counts alike within its class, however many lines it has.
    """
    rng = np.random.default_rng(seed)
    share = 1 / np.bincount(qualities, minlength=2)[qualities]
    lines = np.concatenate(texts)[:, None]
    sizes = np.array([len(t) for t in texts])
    single = LineField.fit(lines, np.repeat(qualities, sizes)[:, None], np.repeat(share / sizes, sizes))
    chains, labels, weights = [], [], []
    kinds: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
    for text, quality, part in zip(texts, qualities, share):
        emit = text @ single.emission
        marks = np.maximum(quality, emit[:, 1] > emit[:, 0]).astype(int)
        if marks.all():
            marks[:] = quality
        kinds[quality].append(text[marks == quality])
        for at in range(0, len(text), CHAIN_LINES):
            chains.append(text[at:at + CHAIN_LINES])
            labels.append(marks[at:at + CHAIN_LINES])
            weights.append(part * len(chains[-1]) / len(text))
    joined = max(map(len, kinds))
    for i in range(joined):
        parts, marks = [], []
        kind = i % 2
        for _ in range(int(rng.integers(2, 5))):
            source = kinds[kind][int(rng.integers(0, len(kinds[kind])))]
            at = int(rng.integers(0, len(source)))
            parts.append(source[at:at + int(rng.integers(1, CHAIN_LINES // 4 + 1))])
            marks.append(np.full(len(parts[-1]), kind))
            kind = 1 - kind
        chains.append(np.concatenate(parts))
        labels.append(np.concatenate(marks))
        weights.append(2 / joined)
    return LineField.fit(chains, labels, np.array(weights))


def fit_line_field(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   training_docs: int = TRAINING_DOCS) -> LineField | None:
    """Fit on at most ``training_docs`` labelled documents of each quality.

    The sample is fixed by a hash of the ids, and all lines of its texts are
    learnt from.  Returns None when either class
    has no document with a word, so that nothing could be told apart.
    """
    known = labels.where("quality in (0, 1)").select(
        F.col("doc_id").cast("long").alias("label_id"), F.col("quality").cast("int").alias("quality"))
    by_hash = F.xxhash64("label_id"), "label_id"
    sample = known.where("quality = 0").orderBy(*by_hash).limit(training_docs).union(
        known.where("quality = 1").orderBy(*by_hash).limit(training_docs))
    chosen = id_and_text(docs, id_col, text_col).join(
        F.broadcast(sample), F.col("doc_id") == F.col("label_id")).select("text", "quality")

    def run(batches):
        for batch in small_batches(batches):
            features = [np.array(measure(t)[1], np.float64).tobytes()
                        for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(features, pa.binary()), batch["quality"]], ["features", "quality"])

    rows = [r for r in chosen.mapInArrow(run, "features binary, quality int").collect() if r.features]
    rows.sort(key=lambda r: (r.quality, bytes(r.features)))
    if len({r.quality for r in rows}) < 2:
        return None
    return fit_lines([np.frombuffer(r.features).reshape(-1, N_FEATURES) for r in rows], [r.quality for r in rows])


def judge(docs: DataFrame, field: LineField | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its counts, the base rule and the verdict.

    ``content_share`` is the part of the bytes of lines with a word that the
    field marks as content.  A NULL or empty text has no words and fails the
    base rule.  Without a field every line counts as content.  Repeated rows
    are each answered, and an empty table gives an empty result.
    """
    def run(batches):
        for batch in small_batches(batches):
            rows = []
            for text in batch["text"].to_pylist():
                counts, features, sizes = measure(text)
                content = field.content_lines(features) if field else [True] * len(sizes)
                share = sum(n for n, c in zip(sizes, content) if c) / max(1, sum(sizes))
                n_words, repeats = counts[0], counts[4]
                failed = n_words < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n_words
                rows.append((*counts, failed, not failed and share >= CONTENT_SHARE, share))
            columns = list(zip(*rows)) or [[]] * 8
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, columns, kinds)],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "base_failed", "kept", "content_share"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
             "n_repeat_words long, base_failed boolean, kept boolean, content_share double")


def keep_good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """The documents, all columns, that pass the base rules and the line model."""
    rejected = judge(docs, fit_line_field(docs, labels, id_col, text_col), id_col, text_col).where("not kept")
    return docs.join(rejected.select(F.col("doc_id").alias(id_col)).distinct(), id_col, "left_anti") \
        .select(docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    docs = table(spark, folder, "documents")
    return judge(docs, fit_line_field(docs, table(spark, folder, "labels")))
