"""Toxicity scores from a small bidirectional gated recurrent network, trained in numpy.

A word enters the network as a learned vector of its own and the sum of its
characters' vectors (four at a time). The network reads overlapping windows of
words in both directions, attention pools its states, and a text's score is
that of its most toxic window, so one insult in a long text counts.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.text import documents, labelled_sample, same_spans, slices, span_hashes, word_spans

# Any phrase of up to WINDOW - STRIDE + 1 words lies whole in some window.
WINDOW, STRIDE = 16, 8
WORDS, GRAMS = 1 << 14, 1 << 15  # rows of the two embedding tables; words and characters are hashed to them
WORD_SIZE, GRAM_SIZE, HIDDEN = 4, 8, 8
GRAM = 4
# Bounds of the training sample: labelled texts of either kind, and bytes of a text.
TOXIC_SAMPLE, CLEAN_SAMPLE, LONGEST = 1500, 2500, 10_000

# Letters in lower case, punctuation as space.
PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + string.punctuation.encode(),
                        string.ascii_lowercase.encode() + b" " * len(string.punctuation))


class Words:
    """The words of some texts: each distinct word's features, and every text's words in windows."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b" ".join(texts).translate(PLAIN) + b" ", np.uint8)
        starts, ends = word_spans(data)
        codes, firsts = same_spans(data, starts, ends) if len(starts) else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        a, b = starts[firsts], ends[firsts]
        # Code 0 is padding, a word without features.
        self.word = np.append(0, 1 + (span_hashes(data, a, b) % np.uint64(WORDS - 1)).astype(np.int64)) if len(a) else np.zeros(1, np.int64)
        padded = np.concatenate([[32], data, [32, 32]]).astype(np.uint32)
        quads = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16 | padded[3:] << 24
        counts = np.maximum(b - a - GRAM + 3, 0)  # with the space on either side
        self.counts = np.append(0, counts)
        self.first_gram = np.cumsum(self.counts) - self.counts
        at = np.repeat(a - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
        self.grams = (quads[at] * np.uint32(2654435761) >> np.uint32(32 - 15)).astype(np.int64)
        begins = np.cumsum([len(x) + 1 for x in texts])
        words = np.diff(np.append(0, np.searchsorted(starts, begins)))
        windows = np.maximum(-(-(words - WINDOW) // STRIDE) + 1, 1)
        self.text = np.repeat(np.arange(len(texts)), windows)
        nth = np.arange(len(self.text)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = nth[:, None] * STRIDE + np.arange(WINDOW)
        first = np.cumsum(words) - words
        tokens = np.append(codes + 1, 0)
        self.windows = np.where(at < words[self.text][:, None], tokens[np.minimum(first[self.text][:, None] + at, len(codes))], 0)

    def gram_rows(self, used: np.ndarray) -> np.ndarray:
        """Where the characters of some distinct words lie in ``grams``."""
        counts = self.counts[used]
        return np.repeat(self.first_gram[used] - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ToxicityModel:
    """The network's parameters, its forward pass and one step of training."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
        size = WORD_SIZE + GRAM_SIZE
        self.p = {"words": draw(WORDS, WORD_SIZE) * 0.1, "grams": draw(GRAMS, GRAM_SIZE) * 0.1,
                  "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.p |= {"W" + side: draw(size, 3 * HIDDEN), "U" + side: draw(HIDDEN, 3 * HIDDEN), "c" + side: np.zeros(3 * HIDDEN, np.float32)}
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        self.steps = 0

    def _inputs(self, words: Words, used: np.ndarray) -> np.ndarray:
        """The vectors of some of the distinct words."""
        counts = words.counts[used]
        sums = np.zeros((len(used), GRAM_SIZE), np.float32)
        some = counts > 0
        if some.any():
            rows = self.p["grams"][words.grams[words.gram_rows(used)]]
            sums[some] = np.add.reduceat(rows, (np.cumsum(counts) - counts)[some], axis=0)
        out = np.tanh(np.hstack([self.p["words"][words.word[used]], sums]))
        out[used == 0] = 0
        return out

    def _read(self, inputs: np.ndarray, side: str, tape: list | None) -> np.ndarray:
        """States after each word, read forwards ("f") or backwards ("b"); inputs: word position first."""
        U, h = self.p["U" + side], np.zeros((inputs.shape[1], HIDDEN), np.float32)
        states = np.empty((len(inputs), *h.shape), np.float32)
        for t in range(len(inputs)) if side == "f" else reversed(range(len(inputs))):
            x, g = inputs[t], h @ U
            gates = _sigmoid(x[:, :2 * HIDDEN] + g[:, :2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN:] + r * g[:, 2 * HIDDEN:])
            if tape is not None:
                tape.append((t, h, z, r, new, g[:, 2 * HIDDEN:]))
            h = new + z * (h - new)
            states[t] = h
        return states

    def _pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = np.exp(np.clip(states @ self.p["attend"], -30, 30))
        weights /= weights.sum(axis=0)
        return weights, np.einsum("tn,tnh->nh", weights, states)

    def logits(self, words: Words, chosen: np.ndarray | None = None) -> np.ndarray:
        """One logit per window."""
        inputs = self._inputs(words, np.arange(len(words.word)))
        projected = {s: inputs @ self.p["W" + s] + self.p["c" + s] for s in "fb"}
        windows = words.windows if chosen is None else words.windows[chosen]
        out = []
        for k in range(0, len(windows), 8192):
            part = windows[k:k + 8192].T
            states = np.concatenate([self._read(projected[s][part], s, None) for s in "fb"], axis=2)
            out.append(self._pool(states)[1] @ self.p["out"] + self.p["bias"])
        return np.concatenate(out) if out else np.zeros(0, np.float32)

    def gradients(self, words: Words, chosen: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy of some windows and its derivatives."""
        part = words.windows[chosen].T
        used, at = np.unique(part, return_inverse=True)
        inputs = self._inputs(words, used)
        x, tapes = inputs[at.reshape(part.shape)], {"f": [], "b": []}
        states = np.concatenate([self._read(x @ self.p["W" + s] + self.p["c" + s], s, tapes[s]) for s in "fb"], axis=2)
        weights, pooled = self._pool(states)
        logits = pooled @ self.p["out"] + self.p["bias"]
        loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
        d = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        grad = {"out": pooled.T @ d, "bias": d.sum(keepdims=True)}
        d_pooled = d[:, None] * self.p["out"]
        d_weight = np.einsum("tnh,nh->tn", states, d_pooled)
        d_attend = weights * (d_weight - (weights * d_weight).sum(axis=0))
        grad["attend"] = np.einsum("tn,tnh->h", d_attend, states)
        d_states = weights[:, :, None] * d_pooled + d_attend[:, :, None] * self.p["attend"]
        d_x = np.zeros_like(x)
        for s, own in (("f", d_states[:, :, :HIDDEN]), ("b", d_states[:, :, HIDDEN:])):
            W, U = self.p["W" + s], self.p["U" + s]
            dW, dU, dc, dh = np.zeros_like(W), np.zeros_like(U), np.zeros(3 * HIDDEN, np.float32), 0
            for t, before, z, r, new, g in reversed(tapes[s]):
                dh = dh + own[t]
                d_new = dh * (1 - z) * (1 - new ** 2)
                d_gates = np.hstack([dh * (before - new) * z * (1 - z), d_new * g * r * (1 - r)])
                d_in, d_hidden = np.hstack([d_gates, d_new]), np.hstack([d_gates, d_new * r])
                dW, dU, dc = dW + x[t].T @ d_in, dU + before.T @ d_hidden, dc + d_in.sum(axis=0)
                d_x[t] += d_in @ W.T
                dh = dh * z + d_hidden @ U.T
            grad |= {"W" + s: dW, "U" + s: dU, "c" + s: dc}
        d_word = np.zeros((len(used), x.shape[2]), np.float32)
        np.add.at(d_word, at.ravel(), d_x.reshape(-1, x.shape[2]))
        d_word *= 1 - inputs ** 2
        d_word[used == 0] = 0
        grad["words"], grad["grams"] = np.zeros_like(self.p["words"]), np.zeros_like(self.p["grams"])
        np.add.at(grad["words"], words.word[used], d_word[:, :WORD_SIZE])
        np.add.at(grad["grams"], words.grams[words.gram_rows(used)], np.repeat(d_word[:, WORD_SIZE:], words.counts[used], axis=0))
        return loss, grad

    def step(self, words: Words, chosen: np.ndarray, labels: np.ndarray, rate: float = 0.01) -> float:
        """One step of Adam."""
        loss, grad = self.gradients(words, chosen, labels)
        self.steps += 1
        for k, g in grad.items():
            m, v = self.moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g ** 2 - v)
            self.p[k] -= rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(v / (1 - 0.99 ** self.steps)) + 1e-6)
        return loss

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The score of each text, that of its most toxic window."""
        words = Words(texts)
        best = np.full(len(texts), -np.inf)
        np.maximum.at(best, words.text, self.logits(words))
        return _sigmoid(best)


def _top(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The window of the greatest value in each text."""
    order = np.lexsort((values, text))
    return order[np.append(text[order][1:] != text[order][:-1], True)]


def train(texts: list[bytes], labels: np.ndarray, rounds: int = 3, epochs: int = 5, seed: int = 3) -> ToxicityModel:
    """Learn from labels of whole texts.

    Which window makes a text toxic isn't labelled. The first round takes the
    window with the most telling word, by how much oftener toxic texts hold
    its parts; later rounds take the window that the network itself scores
    highest, in clean texts too, beside windows drawn at random from these.
    Without texts of both labels nothing tells them apart: every text then
    scores close to 0, so that none is rejected.
    """
    model, rng = ToxicityModel(seed), np.random.default_rng(seed)
    if not len(texts) or labels.min() == labels.max():
        model.p["out"][:], model.p["bias"][:] = 0, -20
        return model
    words = Words(texts)
    toxic, clean = labels[words.text] == 1, np.flatnonzero(labels[words.text] == 0)
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    seen = np.divmod(np.unique(np.repeat(words.text, WINDOW) * len(words.word) + words.windows.ravel()), len(words.word))
    pairs = np.unique(np.repeat(seen[0], words.counts[seen[1]]) * GRAMS + words.grams[words.gram_rows(seen[1])])
    share = [np.bincount(pairs[labels[pairs // GRAMS] == k] % GRAMS, minlength=GRAMS) / np.sum(labels == k) for k in (0, 1)]
    gain = share[1] * np.log((share[1] + 1e-4) / (share[0] + 1e-4))
    telling = np.zeros(len(words.counts))
    np.maximum.at(telling, owner, gain[words.grams])
    value = telling[words.windows].max(axis=1)
    for _ in range(rounds):
        top = _top(value, words.text)
        yes, no = top[toxic[top]], top[~toxic[top]]
        no = np.concatenate([no, rng.choice(clean, size=min(len(clean), 2 * len(no)), replace=False)])
        rows = np.concatenate([yes, no])
        target = np.concatenate([np.ones(len(yes)), np.zeros(len(no))]).astype(np.float32)
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for k in range(0, len(order), 512):
                model.step(words, rows[order[k:k + 512]], target[order[k:k + 512]])
        value = model.logits(words)
    return model


def train_on(docs: DataFrame, labels: DataFrame, usable: Column) -> ToxicityModel:
    """Train on a bounded sample of labelled documents.

    ``labels`` has doc_id and toxic. Up to ``TOXIC_SAMPLE`` and
    ``CLEAN_SAMPLE`` labelled ids that meet ``usable`` are drawn by hash, and
    of their texts those of up to ``LONGEST`` bytes are read.
    """
    sizes = {1: TOXIC_SAMPLE, 0: CLEAN_SAMPLE}
    return train(*labelled_sample(docs, labels.where(usable), "toxic", sizes, LONGEST))


def scored(df: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """``df`` with a double column ``name`` from 0 to 1, higher for likelier toxic texts.

    Whole texts are scored. Null and empty texts are one empty window; repeated
    rows get equal scores; other columns stay; an empty table stays empty.
    """
    shared = df.sparkSession.sparkContext.broadcast(model.p)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own = ToxicityModel.__new__(ToxicityModel)
        own.p = shared.value
        return pa.array(np.concatenate([np.zeros(0), *(own.scores(part) for part in slices(texts, 2_000_000))]))

    return df.withColumn(name, score.asNondeterministic()(F.col(text_col)))


def held_out() -> Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fitted(spark: SparkSession, folder: str) -> ToxicityModel:
    """A model of the folder's labels, those of held-out documents left aside."""
    return train_on(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), ~held_out())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was held out."""
    done = scored(documents(spark, folder).select("doc_id", "text"), fitted(spark, folder))
    return done.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                       (F.col("score") >= 0.5).cast("int").alias("predicted"))
