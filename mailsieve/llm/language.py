"""Label the language of texts with a bidirectional gated recurrent network over bytes.

The network is trained here, in NumPy, by backpropagation through time on windows of a bounded
sample of labelled documents.  It then reads every text from both sides in windows of a fixed
number of bytes, gives each byte a probability for each language, and averages them over the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsieve.sources.tables import read_table
from mailsieve.workers import ship_by_value

UNKNOWN = "und"
UNITS = 8
WINDOW = 128  # bytes that the network reads at a time
SAMPLE_PER_LANGUAGE = 400  # documents of each language that it is trained on
TRAIN_WINDOW = 48
STEPS = 160
BATCH = 512
Layer = dict[str, np.ndarray]


def new_layer(rng: np.random.Generator, units: int) -> Layer:
    """Gates are update, reset and new state; ``bytes`` is what each byte adds to them, ``state`` what the last state adds."""
    return {"bytes": rng.normal(0, 0.3, (256, 3 * units)).astype(np.float32), "state": rng.normal(0, units**-0.5, (units, 3 * units)).astype(np.float32)}


def read_bytes(layer: Layer, codes: np.ndarray, real: np.ndarray | None = None, trace: list | None = None) -> np.ndarray:
    """The states after each byte; ``codes`` is (time, window).  ``trace`` gets what backpropagation needs.

    Where ``real`` is 0 a window has no text, and its state is held at zero.
    """
    units = layer["state"].shape[0]
    states = np.zeros((len(codes) + 1, codes.shape[1], units), np.float32)
    added = np.empty((codes.shape[1], 3 * units), np.float32)
    for t, code in enumerate(codes):
        last = states[t]
        np.take(layer["bytes"], code, axis=0, out=added, mode="clip")
        own = last @ layer["state"]
        gates = np.tanh((added[:, : 2 * units] + own[:, : 2 * units]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
        update, reset = gates[:, :units], gates[:, units:]
        new = np.tanh(added[:, 2 * units :] + reset * own[:, 2 * units :])
        np.add(new, update * (last - new), out=states[t + 1])
        if real is not None:
            states[t + 1] *= real[t][:, None]
        if trace is not None:
            trace.append((last, update, reset, new, own[:, 2 * units :]))
    return states[1:]


def learn_bytes(layer: Layer, codes: np.ndarray, real: np.ndarray, trace: list, slopes: np.ndarray) -> Layer:
    """Gradients of a layer by backpropagation through time; ``slopes`` are the loss gradients of its states."""
    units = layer["state"].shape[0]
    by_byte, by_state = np.zeros_like(layer["bytes"]), np.zeros_like(layer["state"])
    later = np.zeros_like(slopes[0])
    for t in range(len(codes) - 1, -1, -1):
        last, update, reset, new, own = trace[t]
        slope = (slopes[t] + later) * real[t][:, None]
        d_new = slope * (1 - update) * (1 - new * new)
        d_update = slope * (last - new) * update * (1 - update)
        d_reset = d_new * own * reset * (1 - reset)
        d_own = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        by_state += last.T @ d_own
        np.add.at(by_byte, codes[t], np.concatenate([d_update, d_reset, d_new], axis=1))
        later = slope * update + d_own @ layer["state"].T
    return {"bytes": by_byte, "state": by_state}


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


class LanguageNetwork:
    """Two recurrent layers, one for each direction, and a softmax over the languages at every byte."""

    def __init__(self, languages: list[str], units: int = UNITS, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.back = new_layer(rng, units), new_layer(rng, units)
        self.out = {"weights": np.zeros((2 * units, len(languages)), np.float32), "bias": np.zeros(len(languages), np.float32)}

    def states(self, codes: np.ndarray, real: np.ndarray | None = None, ahead: list | None = None, back: list | None = None) -> np.ndarray:
        """The states of both layers at each byte (time, window)."""
        backwards = read_bytes(self.back, codes[::-1], None if real is None else real[::-1], back)
        return np.concatenate([read_bytes(self.ahead, codes, real, ahead), backwards[::-1]], axis=2)

    def label(self, codes: np.ndarray, real: np.ndarray | None = None) -> np.ndarray:
        """Probabilities (time, window, language) for bytes (time, window)."""
        return softmax(self.states(codes, real) @ self.out["weights"] + self.out["bias"])

    def gradients(self, codes: np.ndarray, real: np.ndarray, truth: np.ndarray) -> tuple[Layer, Layer, Layer]:
        """Slopes of the mean cross-entropy of the real bytes, for each layer."""
        ahead, back = [], []
        states = self.states(codes, real, ahead, back)
        error = softmax(states @ self.out["weights"] + self.out["bias"])
        error[:, np.arange(len(truth)), truth] -= 1
        error *= (real / real.sum())[:, :, None]
        slopes = error @ self.out["weights"].T
        units = slopes.shape[2] // 2
        return (
            learn_bytes(self.ahead, codes, real, ahead, slopes[:, :, :units]),
            learn_bytes(self.back, codes[::-1], real[::-1], back, slopes[::-1, :, units:]),
            {"weights": np.tensordot(states, error, axes=([0, 1], [0, 1])), "bias": error.sum(axis=(0, 1))},
        )

    def fit(self, windows: np.ndarray, sizes: np.ndarray, labels: np.ndarray, steps: int = STEPS, batch: int = BATCH, rate: float = 0.02, seed: int = 7) -> None:
        """Adam on the mean cross-entropy of all bytes; ``windows`` is (window, time), with ``sizes`` bytes of text in each."""
        rng = np.random.default_rng(seed)
        groups = (self.ahead, self.back, self.out)
        means = [{k: np.zeros_like(v) for k, v in g.items()} for g in groups]
        squares = [{k: np.zeros_like(v) for k, v in g.items()} for g in groups]
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(windows), batch)
            real = (np.arange(windows.shape[1])[:, None] < sizes[chosen]).astype(np.float32)
            gradients = self.gradients(windows[chosen].T, real, labels[chosen])
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1))) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for group, gradient, mean, square in zip(groups, gradients, means, squares, strict=True):
                for k, g in gradient.items():
                    mean[k] += np.float32(0.1) * (g - mean[k])
                    square[k] += np.float32(0.001) * (g * g - square[k])
                    group[k] -= (pace * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)

    def score(self, texts: list[bytes], width: int = WINDOW, windows: int = 2048) -> np.ndarray:
        """Mean probabilities (text, language) over all bytes of each text; none may be empty."""
        sizes = np.array([len(t) for t in texts])
        counts = -(-sizes // width)
        owner = np.repeat(np.arange(len(texts)), counts)
        grid = np.zeros((len(owner), width), np.uint8)
        first = np.cumsum(counts) - counts
        for text, at, size in zip(texts, first, sizes, strict=True):
            grid[at : at + -(-size // width)].reshape(-1)[:size] = np.frombuffer(text, np.uint8)
        filled = np.minimum(width, sizes[owner] - (np.arange(len(owner)) - first[owner]) * width)
        total = np.zeros((len(texts), len(self.languages)))
        for rows, is_full in ((np.flatnonzero(filled == width), True), (np.flatnonzero(filled < width), False)):
            for at in range(0, len(rows), windows):
                part = rows[at : at + windows]
                real = None if is_full else (np.arange(width)[:, None] < filled[part]).astype(np.float32)
                chances = self.label(np.ascontiguousarray(grid[part].T), real)
                np.add.at(total, owner[part], chances.sum(axis=0) if is_full else (chances * real[:, :, None]).sum(axis=0))
        return total / sizes[:, None]


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """``lang`` and a stretch from a pseudo-random place of up to ``per_language`` texts of each language."""
    draw = F.xxhash64("doc_id", "text")
    stretch = F.expr("substring(text, 1 + cast(pmod(draw, greatest(1, char_length(text) - 400)) as int), 400)")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "stretch"))
    usable = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    return usable.withColumn("draw", draw).select("lang", "draw", stretch.alias("stretch")).withColumn("turn", turn).filter(F.col("turn") <= per_language).select("lang", "stretch")


def train_language_network(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageNetwork | None:
    """Fit the network on ``docs`` (doc_id, text, lang); None if no row can be learnt from.

    At most ``per_language`` documents of each language are fetched, 400 characters of each.
    """
    rows = sorted(labelled_sample(docs, per_language).collect())
    if not rows:
        return None
    network = LanguageNetwork(sorted({r.lang for r in rows}))
    by_language = {lang: [r.stretch.encode() for r in rows if r.lang == lang] for lang in network.languages}
    rng = np.random.default_rng(11)
    windows = np.zeros((4 * per_language * len(by_language), TRAIN_WINDOW), np.uint8)
    sizes, labels = np.empty(len(windows), np.int64), np.repeat(np.arange(len(by_language)), 4 * per_language)
    for row, texts in enumerate(texts for texts in by_language.values() for _ in range(4 * per_language)):
        text = texts[rng.integers(len(texts))]  # as many windows of a rare language as of a common one
        at = rng.integers(max(1, len(text) - TRAIN_WINDOW + 1))
        part = np.frombuffer(text[at : at + TRAIN_WINDOW], np.uint8)
        windows[row, : len(part)], sizes[row] = part, len(part)
    network.fit(windows, sizes, labels)
    return network


def language_of(text: Column, network: LanguageNetwork | None) -> Column:
    """``lang_pred`` and ``score`` of a text, all of which is read.

    A null text, one without a letter, or any text if there is no network, is ``und`` with score 0.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(column: pa.Array) -> pa.Array:
        names, scores = [UNKNOWN] * len(column), np.zeros(len(column))
        held, size = {}, 0

        def label() -> None:
            chances = network.score(list(held.values()))
            for row, best, chance in zip(held, chances.argmax(axis=1), chances.max(axis=1), strict=True):
                names[row], scores[row] = network.languages[best], min(1.0, chance)
            held.clear()

        for row, text in enumerate(column):
            text = text.as_py()
            if network and text and any(map(str.isalpha, text)):
                held[row] = text.encode()
                size += len(held[row])
                if size > 4_000_000:
                    label()
                    size = 0
        if held:
            label()
        return pa.StructArray.from_arrays([pa.array(names), pa.array(scores)], ["lang_pred", "score"])

    return predict(text)


def known_language(docs: DataFrame, least_score: float = 0.35) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, lang) whose language the network, trained on them, can tell.

    If no row tells its language, nothing can be learnt, and every text with a letter stays.
    """
    network = train_language_network(docs)
    if network is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    language = language_of(docs["text"], network)
    judged = docs.select(F.struct("*").alias("doc"), language.alias("language"))
    return judged.filter((F.col("language.lang_pred") != UNKNOWN) & (F.col("language.score") >= least_score)).select("doc.*")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by checksum of their number; a null doc_id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score for each row of ``docs``, learnt from the rows that are not held out.

    Repeated rows are kept.  An empty input gives no row.  Other columns are ignored.
    """
    language = language_of(F.col("text"), train_language_network(docs.filter(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), language.alias("language")).select("doc_id", "held_out", "language.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all ``documents``."""
    return predicted_languages(read_table(spark, data_dir, "documents"))


ship_by_value(__name__)
