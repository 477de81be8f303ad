"""Quality rules from labelled lines: a conditional random field tells content from boilerplate.

Each line gets a few measures, such as its share of signs or repeated words. A
linear-chain conditional random field, trained in numpy, scores them together
with the step from line to line; Viterbi decoding then marks every line. A
text stays if most of its words lie in content lines.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.text import documents, labelled_sample, mixed_bits, slices, span_hashes, word_spans

SIGNS = b"#*$%&|<>"
# Bounds of the training sample: texts of either label, and bytes of a text.
SAMPLE, LONGEST = 1500, 10_000
CONTENT = 1


class Lines:
    """Words, lines and their measures for some texts."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        ends = np.cumsum([len(x) + 1 for x in texts])
        edges = np.append(0, ends)
        per_text = lambda mask: np.diff(np.append(0, np.cumsum(mask))[edges])
        space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        signs = np.isin(data, np.frombuffer(SIGNS, np.uint8))
        self.word_chars = per_text(~space & (data & 0xC0 != 0x80))
        self.n_symbols = per_text(signs)

        starts, stops = word_spans(data)
        words = span_hashes(data, starts, stops)
        word_text = np.searchsorted(ends, starts, side="right")
        self.n_words = np.bincount(word_text, minlength=len(texts))
        repeated = self._repeated(words, word_text)
        self.n_repeat_words = np.bincount(word_text, repeated, len(texts)).astype(np.int64)

        line_ends = np.flatnonzero(data == 0x0A)
        line_starts = np.append(0, line_ends[:-1] + 1)
        self.text = np.searchsorted(ends, line_starts, side="right")
        line = np.searchsorted(line_ends, starts)
        self.words = np.bincount(line, minlength=len(line_ends))
        full = np.flatnonzero(self.words)
        same = np.zeros(len(line_ends), bool)
        keys = mixed_bits(span_hashes(data, line_starts[full], line_ends[full]) + self.text[full].astype(np.uint64))
        same[full] = pd.Series(keys).duplicated().to_numpy()
        self.n_dup_lines = np.bincount(self.text, same, len(texts)).astype(np.int64)

        per_line = lambda mask: np.diff(np.append(0, np.cumsum(mask))[np.append(line_starts, len(data))])
        again = np.zeros(len(words), bool)
        again[1:] = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
        share = 1 / np.maximum(self.words, 1)
        upper = per_line((data >= 0x41) & (data <= 0x5A))
        letters = np.maximum(per_line(((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)), 1)
        self.measures = np.stack([
            np.ones(len(share)), np.minimum(per_line(signs) * share, 2), np.minimum(per_line(data == 0x21) * share, 2),
            np.bincount(line, repeated, len(share)) * share, np.bincount(line, again, len(share)) * share,
            upper / letters, same, self.words < 4], axis=1)

    @staticmethod
    def _repeated(words: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Whether each word lies in a window of three words that its text holds twice or more."""
        out = np.zeros(len(words), bool)
        if len(words) > 2:
            a, b = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
            windows = mixed_bits(mixed_bits(words[:-2] * a + words[1:-1]) * b + words[2:] + text[2:].astype(np.uint64) * a)
            inside = np.flatnonzero(text[:-2] == text[2:])
            found = inside[pd.Series(windows[inside]).duplicated(keep=False).to_numpy()]
            for k in range(3):
                out[found + k] = True
        return out


class LineField:
    """Linear-chain conditional random field with two labels: weights of the measures and of each step."""

    def __init__(self, measures: int):
        self.weights, self.steps = np.zeros((measures, 2)), np.zeros((2, 2))

    @staticmethod
    def _grid(lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts by falling number of lines; the first line of each, and how many texts have a line number."""
        counts = np.bincount(lines.text)
        order = np.argsort(-counts, kind="stable")
        first = np.cumsum(counts) - counts
        return order, first[order], np.cumsum(np.bincount(counts)[::-1])[::-1][1:]

    def decode(self, lines: Lines) -> np.ndarray:
        """The likeliest labels of all lines, by the Viterbi algorithm over all texts side by side."""
        scores = lines.measures @ self.weights
        _, first, alive = self._grid(lines)
        back = np.zeros((len(scores), 2), np.int8)
        for t in range(1, len(alive)):
            at = first[:alive[t]] + t
            ways = scores[at - 1][:, :, None] + self.steps
            back[at] = ways.argmax(axis=1)
            scores[at] += ways.max(axis=1)
        labels = np.zeros(len(scores), np.int64)
        for t in reversed(range(len(alive))):
            more = alive[t + 1] if t + 1 < len(alive) else 0
            at = first[:alive[t]] + t
            labels[at[more:]] = scores[at[more:]].argmax(axis=1)
            labels[at[:more]] = back[at[:more] + 1, labels[at[:more] + 1]]
        return labels

    def gradients(self, lines: Lines, labels: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log-likelihood of the lines' labels and its derivatives, by the forward-backward algorithm."""
        scores = lines.measures @ self.weights
        _, first, alive = self._grid(lines)
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, len(alive)):
            at = first[:alive[t]] + t
            forward[at] += np.logaddexp.reduce(forward[at - 1][:, :, None] + self.steps, axis=1)
        for t in reversed(range(1, len(alive))):
            at = first[:alive[t]] + t
            backward[at - 1] = np.logaddexp.reduce(self.steps + (scores[at] + backward[at])[:, None, :], axis=2)
        whole = np.logaddexp.reduce(forward + backward, axis=1)
        chance = np.exp(forward + backward - whole[:, None])
        truth = np.eye(2)[labels]
        later = np.flatnonzero(lines.text[1:] == lines.text[:-1]) + 1
        pairs = np.exp(forward[later - 1][:, :, None] + self.steps + (scores[later] + backward[later])[:, None, :] - whole[later][:, None, None])
        seen = np.einsum("na,nb->ab", truth[later - 1], truth[later])
        likelihood = (scores * truth).sum() + (self.steps * seen).sum() - whole[first].sum()
        return float(likelihood), lines.measures.T @ (truth - chance), seen - pairs.sum(axis=0)

    def fit(self, lines: Lines, labels: np.ndarray, rounds: int = 150, rate: float = 0.1) -> LineField:
        """Climb the likelihood, a little weight decay included, with Adam."""
        moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (self.weights, self.steps)]
        for k in range(1, rounds + 1):
            _, *grads = self.gradients(lines, labels)
            for x, g, m in zip((self.weights, self.steps), grads, moments):
                g = g / len(labels) - 1e-4 * x
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.01 * (g ** 2 - m[1])
                x += rate * (m[0] / (1 - 0.9 ** k)) / (np.sqrt(m[1] / (1 - 0.99 ** k)) + 1e-8)
        return self


def train(texts: list[bytes], quality: np.ndarray) -> LineField:
    """Learn from labels of whole texts: lines of good texts count as content, those of bad ones as boilerplate.

    Without texts of both labels nothing tells them apart: every line then
    counts as content.
    """
    if not len(texts) or quality.min() == quality.max():
        field = LineField(Lines([b""]).measures.shape[1])
        field.weights[:, CONTENT] = 1
        return field
    lines = Lines(texts)
    return LineField(lines.measures.shape[1]).fit(lines, quality[lines.text])


def judged(df: DataFrame, field: LineField, text_col: str = "text") -> DataFrame:
    """``df`` with a struct ``quality``: each text's counts and the field's verdict.

    ``content_words`` counts the words in content lines; ``content`` tells
    whether they are at least half of all. Null and empty texts have no words
    and aren't content. Repeated rows are judged alike, other columns stay,
    and an empty table stays empty.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_words"]

    @F.arrow_udf(", ".join(f"{n} long" for n in names))
    def measure(texts: pa.Array) -> pa.Array:
        parts: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * len(names)]
        for part in slices(texts, 2_000_000):
            lines = Lines(part)
            content = np.bincount(lines.text, lines.words * (field.decode(lines) == CONTENT), len(part)).astype(np.int64)
            parts.append([lines.n_words, lines.word_chars, lines.n_symbols, lines.n_dup_lines, lines.n_repeat_words, content])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*parts)], names=names)

    out = df.withColumn("quality", measure.asNondeterministic()(F.col(text_col)))
    words = F.col("quality.n_words")
    return out.withColumn("quality", F.col("quality").withField("content", (words > 0) & (2 * F.col("quality.content_words") >= words)))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document; short and repetitive ones fail before the verdict."""
    docs = documents(spark, folder)
    sample = labelled_sample(docs, spark.read.parquet(f"{folder}/labels.parquet"), "quality", {0: SAMPLE, 1: SAMPLE}, LONGEST)
    done = judged(docs.select("doc_id", "text"), train(*sample)).select("doc_id", "quality.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (done.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("content"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))
