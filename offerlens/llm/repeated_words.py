"""Removal of repeated passages of words, found with suffix automata.

Texts that may share a passage are read into one suffix automaton, first
places first. While it reads, the automaton knows how long a stretch up to the
current word it has met before. Where this reaches the threshold, the words
are a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.repeats import covered, repeated_windows, with_id, with_spans
from offerlens.llm.text import documents, slices, span_hashes, word_spans

ANCHOR_WORDS = 6


class SuffixAutomaton:
    """All substrings of the sequences read so far; each new sequence starts at the root."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, state: int, symbol: int) -> int:
        """The state for just what follows ``state`` by ``symbol``, made from a longer one if need be."""
        target = self.next[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = clone
            state = self.link[state]
        return clone

    def read(self, symbols: list[int]) -> list[int]:
        """Add a sequence; for each symbol, the longest stretch ending there that also ended earlier."""
        last, matched = 0, []
        for symbol in symbols:
            if symbol in self.next[last]:
                last = self._split(last, symbol)
                matched.append(self.length[last])
                continue
            new = self._state({}, 0, self.length[last] + 1)
            while last >= 0 and symbol not in self.next[last]:
                self.next[last][symbol] = new
                last = self.link[last]
            if last >= 0:
                self.link[new] = self._split(last, symbol)
            matched.append(self.length[self.link[new]])
            last = new
        return matched


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words' hashes, and how many words lie before each text."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    starts, ends = word_spans(data)
    return span_hashes(data, starts, ends), np.append(0, np.searchsorted(starts, np.cumsum([len(x) + 1 for x in texts])))


def repeated_passages_of(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Texts without the words that repeat an earlier passage.

    A window is ``window`` consecutive words of a text; it is a copy if its
    words also start earlier, in a text of smaller id or before it in the same
    text. Returns ``id``, ``n_words``, ``n_removed`` (words in copies) and
    ``kept``, the other words joined by single spaces. Windows are judged on
    the texts as given. Null and empty texts have no words; rows that
    repeat both id and text are taken for one, so they don't remove each other;
    different texts may share an id or have none, and come in a fixed order
    then; a null id counts as the smallest; other columns are left out; an
    empty table gives no rows. Ids are integers.
    """

    def resolve(contents: list[tuple[int, np.ndarray]]) -> list[np.ndarray]:
        out, current, automaton = [], None, SuffixAutomaton()
        for anchor, words in contents:
            if anchor != current:
                current, automaton = anchor, SuffixAutomaton()
            out.append(np.array(automaton.read(words.tolist())[window - 1:]) >= window)
        return out

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                spans, rows = batch.column(2).slice(at, len(part)).to_pylist(), []
                for text, own in zip(part, spans):
                    words = text.split()
                    kept = words
                    if own:
                        gone = covered(len(words), own, window).tolist()
                        kept = [w for w, g in zip(words, gone) if not g]
                    rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
                counts, removed, texts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(texts, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])
                at += len(part)

    texts = with_id(df, id_col, text_col)
    windows = repeated_windows(texts, _words, resolve, window, min(ANCHOR_WORDS, window), keep_first=True)
    out = with_spans(texts, windows).select("id", "text", "spans").mapInArrow(keep, "id long, n_words long, n_removed long, kept string")
    return out.withColumn("id", F.when(F.col("id") != -(1 << 63), F.col("id")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that occur earlier."""
    return repeated_passages_of(documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
