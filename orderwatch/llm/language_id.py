"""Language identification with a bidirectional gated recurrent network over bytes.

Texts are read as UTF-8 in windows of ``WINDOW`` bytes. One recurrent network reads each window
forwards, another backwards; their two states label every byte position with a language, and a
document's probabilities pool the positions of all its windows. The network is trained in numpy
by backpropagation through time on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 64
BLOCK = 2048
UNDETERMINED = "und"


@dataclass
class ByteTagger:
    """Weights of the network; direction 0 reads forwards, 1 backwards.

    ``inputs`` (2, 256, 3H) is each byte's share of the update gate, reset gate and candidate,
    ``recurrent`` (2, H, 3H) the previous state's, ``output`` (2H, languages) and ``bias`` turn
    both states into scores.
    """

    languages: list[str]
    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], hidden: int = 8, seed: int = 7) -> ByteTagger:
        rng = np.random.default_rng(seed)

        def draw(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(languages, draw(2, 256, 3 * hidden, scale=0.3),
                   draw(2, hidden, 3 * hidden, scale=hidden ** -0.5),
                   draw(2 * hidden, len(languages), scale=0.3), np.zeros(len(languages), np.float32))

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def states(self, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (bytes, 2H, windows) for ``windows`` (bytes, windows); ``keep`` gets the gates.

        Features come before windows so that every gate is one contiguous block.
        """
        length, n = windows.shape
        h = self.recurrent.shape[1]
        out = np.empty((length, 2 * h, n), np.float32)
        scale = np.repeat(np.float32([0.5, 1]), [2 * h, h])  # sigmoid(x) = (1 + tanh(x / 2)) / 2
        for d in (0, 1):
            table = np.ascontiguousarray((self.inputs[d] * scale).T)
            weights = np.ascontiguousarray((self.recurrent[d] * scale).T)
            state = np.zeros((h, n), np.float32)
            for t in range(length) if d == 0 else range(length - 1, -1, -1):
                given = table.take(windows[t], axis=1)
                past = weights @ state
                gates = np.tanh(given[:2 * h] + past[:2 * h])
                gates += 1
                gates *= 0.5
                update, reset = gates[:h], gates[h:]
                new = np.tanh(given[2 * h:] + reset * past[2 * h:])
                if keep is not None:
                    keep.append((d, t, state, update, reset, new, past[2 * h:]))
                state = state - new
                state *= update
                state += new
                out[t, d * h:(d + 1) * h] = state
        return out

    def log_probabilities(self, states: np.ndarray) -> np.ndarray:
        """Log probabilities (bytes, languages, windows) at every position."""
        scores = self.output.T @ states + self.bias[:, None]
        scores -= scores.max(axis=1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
        return scores

    def gradients(self, windows: np.ndarray, targets: np.ndarray,
                  importance: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Weighted mean cross-entropy over all positions, and its gradient for each weight.

        ``targets`` and ``importance`` have one entry per window. Padding bytes (0) don't count.
        """
        kept: list = []
        states = self.states(windows, kept)
        logs = self.log_probabilities(states)
        share = (windows != 0) * importance
        share = (share / max(share.sum(), 1e-9)).astype(np.float32)
        every = np.arange(len(targets))
        loss = -float((logs[:, targets, every] * share).sum())
        wrong = np.exp(logs)
        wrong[:, targets, every] -= 1
        wrong *= share[:, None]
        h = self.recurrent.shape[1]
        g_in, g_rec = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        g_out = np.einsum("thn,tcn->hc", states, wrong)
        into = self.output @ wrong
        carried, direction = None, None
        for d, t, before, update, reset, new, past in reversed(kept):
            if d != direction:
                carried, direction = np.zeros_like(before), d
            up = into[t, d * h:(d + 1) * h] + carried
            to_new = up * (1 - update) * (1 - new * new)
            to_gates = np.concatenate([up * (before - new) * update * (1 - update),
                                       to_new * past * reset * (1 - reset)])
            to_past = np.concatenate([to_gates, to_new * reset])
            np.add.at(g_in[d], windows[t], np.concatenate([to_gates, to_new]).T)
            g_rec[d] += before @ to_past.T
            carried = up * update + self.recurrent[d] @ to_past
        return loss, [g_in, g_rec, g_out, wrong.sum(axis=(0, 2))]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Pooled probabilities (texts, languages) of whole texts; uniform for empty ones."""
        sizes = np.array([-(-len(t) // WINDOW) for t in texts])
        owner = np.repeat(np.arange(len(texts)), sizes)
        data = np.frombuffer(b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, sizes)), np.uint8)
        data = data.reshape(-1, WINDOW)
        total = np.zeros((len(texts), len(self.languages)))
        count = np.zeros(len(texts))
        for i in range(0, len(data), BLOCK):
            block = np.ascontiguousarray(data[i:i + BLOCK].T)
            real = block != 0
            found = np.exp(self.log_probabilities(self.states(block)))
            np.add.at(total, owner[i:i + BLOCK], np.einsum("tcn,tn->nc", found, real))
            np.add.at(count, owner[i:i + BLOCK], real.sum(axis=0))
        return np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], 1 / len(self.languages))


def fit(texts: list[str], languages: list[str], hidden: int = 8, passes: int = 4, batch: int = 512,
        rate: float = 0.02, seed: int = 7) -> ByteTagger:
    """Train a tagger with Adam on labelled texts; rarer languages weigh more."""
    names = sorted(set(languages))
    model = ByteTagger.fresh(names, hidden, seed)
    windows, targets = [], []
    for text, language in zip(texts, languages):
        data = text.encode("utf-8", "replace")
        for i in range(0, len(data), WINDOW):
            windows.append(data[i:i + WINDOW].ljust(WINDOW, b"\0"))
            targets.append(names.index(language))
    x = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW)
    y = np.array(targets)
    importance = (len(y) / np.maximum(np.bincount(y, minlength=len(names)), 1))[y] ** 0.5
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights]
    rng, step = np.random.default_rng(seed), 0
    steps = passes * -(-len(x) // batch)
    for _ in range(passes):
        order = rng.permutation(len(x))
        for i in range(0, len(x), batch):
            part = order[i:i + batch]
            _, found = model.gradients(np.ascontiguousarray(x[part].T), y[part], importance[part])
            step += 1
            pace = rate * (1 - 0.9 * step / steps)
            for w, g, (m, v) in zip(model.weights, found, moments):
                g = np.clip(g, -1, 1)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return model


def train(labelled: DataFrame, sample_rows: int = 2400, sample_chars: int = 384, **options) -> ByteTagger | None:
    """Fit on a sample of ``labelled`` (doc_id, text, lang): at most ``sample_rows`` rows.

    Rows are chosen by hash of doc_id, and ``sample_chars`` characters from a hashed position
    stand for each. Rows with null text or lang don't count. None without any usable row.
    """
    usable = labelled.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    at = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - sample_chars + 1, F.lit(1)))
    rows = (usable.select(F.xxhash64("doc_id").alias("draw"), "doc_id", "lang",
                          F.col("text").substr((at + 1).cast("int"), F.lit(sample_chars)).alias("text"))
            .orderBy("draw", "doc_id").limit(sample_rows).collect())
    return fit([r["text"] for r in rows], [r["lang"] for r in rows], **options) if rows else None


def language_of(text: Column, model: ByteTagger | None) -> Column:
    """Struct (lang, score): the likeliest language of a whole text and its probability.

    Null texts, texts without a letter and all texts when there is no model are ``und`` with
    score 0.
    """
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(model.languages, dtype=object)
        for batch in batches:
            found = model.score([(t or "").encode("utf-8", "replace") for t in batch])
            lettered = batch.notna().to_numpy()
            yield pd.DataFrame({"lang": np.where(lettered, names[found.argmax(axis=1)], UNDETERMINED),
                                "score": np.where(lettered, found.max(axis=1).clip(0, 1), 0.0)})

    # Spark repeats a deterministic function in every filter on its result, and the network is costly.
    return identify.asNondeterministic()(F.when(text.rlike(r"\p{L}"), text))


def identify_languages(documents: DataFrame, model: ByteTagger | None, lang: str = "lang_pred",
                       score: str = "score") -> DataFrame:
    """``documents`` with the predicted language and its probability added.

    Every other column and row is kept, repeated ones too; columns that already have the two
    new names are replaced.
    """
    found = "_language_found"
    while found in documents.columns:
        found += "_"
    return (documents.withColumn(found, language_of(F.col("text"), model))
            .withColumns({lang: F.col(f"{found}.lang"), score: F.col(f"{found}.score")}).drop(found))
