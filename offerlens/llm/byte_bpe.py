"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are cut into pieces by classes of code points: every character is a
function from state to state, functions are composed in an associative scan,
and the states before and after each character tell where a piece starts. No
regular expression runs. Pieces are merged to tokens once and then cached.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.text import documents, gather, same_spans, slices

LETTER, NUMBER, OTHER, SPACE, BLANK = range(5)  # BLANK: white space other than U+0020
# Unicode's White_Space characters other than U+0020.
BLANKS = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# States between characters. OPEN: an apostrophe here may begin a contraction.
# ONE, TWO: inside a contraction, with so many letters to come.
OPEN, CLOSED, ONE, TWO = range(4)
CACHED_PIECES = 250_000
LONG_PIECE = 48
NONE = np.int32(2**31 - 1)


def _function(*to: int) -> int:
    """A function on the four states, packed in a byte."""
    return sum(state << 2 * k for k, state in enumerate(to))


PLAIN = _function(OPEN, OPEN, OPEN, ONE)
CLOSING = _function(CLOSED, CLOSED, CLOSED, CLOSED)
SHORT = _function(ONE, CLOSED, ONE, ONE)  # an apostrophe before s, t, m or d
LONG = _function(TWO, CLOSED, TWO, TWO)  # an apostrophe before re, ve or ll


@functools.cache
def _classes() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[BLANKS] = BLANK
    table[0x20] = SPACE
    return table


@functools.cache
def _composed() -> np.ndarray:
    """Entry ``f << 8 | g``: the function that applies f, then g."""
    f, g = np.divmod(np.arange(1 << 16), 256)
    out = np.zeros(1 << 16, np.int64)
    for k in range(4):
        out |= (g >> 2 * (f >> 2 * k & 3) & 3) << 2 * k
    return out.astype(np.uint8)


def _scan(functions: np.ndarray) -> np.ndarray:
    """Composition of each prefix of ``functions``; blocks are scanned side by side, then joined."""
    table, n = _composed(), len(functions)
    if n < 64:
        out = functions.copy()
        for i in range(1, n):
            out[i] = table[int(out[i - 1]) << 8 | int(out[i])]
        return out
    width = int(np.sqrt(n / 8)) + 1
    blocks = -(-n // width)
    grid = np.full(blocks * width, _function(0, 1, 2, 3), np.uint8)
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(blocks, width).T)
    for i in range(1, width):
        grid[i] = table[grid[i - 1].astype(np.uint16) << 8 | grid[i]]
    before = _scan(grid[-1])[:-1]
    grid[:, 1:] = table[before.astype(np.uint16) << 8 | grid[:, 1:]]
    return grid.T.reshape(-1)[:n]


def piece_starts(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Positions where a piece starts, in the code points of texts laid end to end.

    ``firsts`` holds the position of each non-empty text's first character.
    Pieces are contractions, runs of letters, numbers or other signs with one
    leading space, and white space; they follow the vocabulary's split pattern.
    """
    n = len(points)
    kind = _classes()[points]
    first = np.zeros(n + 1, bool)
    first[firsts] = True
    first[n] = True
    functions = np.where((kind == OTHER) | (kind == SPACE), np.uint8(CLOSING), np.uint8(PLAIN))
    for at in np.flatnonzero(points == 0x27).tolist():
        stop = at + 1 + int(np.argmax(first[at + 1:at + 4])) if first[at + 1:at + 4].any() else at + 3
        after = "".join(map(chr, points[at + 1:stop]))
        if after[:1] and after[0] in "stmd":
            functions[at] = SHORT
        elif after in ("re", "ve", "ll"):
            functions[at] = LONG
    for k in range(4):  # a text's first character starts from OPEN, whatever came before
        start = firsts[(functions[firsts] & 3) == k]
        functions[start] = _function(k, k, k, k)
    after = _scan(functions) & 3
    before = np.empty(n, np.uint8)
    before[1:] = after[:-1]
    before[firsts] = OPEN
    white = kind >= SPACE
    starts = np.empty(n, bool)
    starts[1:] = (kind[1:] != kind[:-1]) & (kind[:-1] != SPACE)
    starts[2:] |= (before[1:-1] == ONE) & ~white[2:]
    ends = np.empty(n, bool)  # the last white-space character before something else
    ends[:-1] = white[:-1] & ~white[1:]
    ends[-1] = False
    ends &= ~first[1:]
    starts[1:] = np.where(white[1:], ~white[:-1] | ends[1:], starts[1:])
    starts &= before < ONE
    starts[firsts] = True
    return np.flatnonzero(starts)


class BytePairEncoder:
    """Merges pieces to token ids; ``ranks`` maps every token's bytes to its id, lowest merged first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.widths = np.array([len(x) for x in self.tokens], np.uint8)
        self.flat = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.starts = np.cumsum(self.widths, dtype=np.int64) - self.widths
        self.cache: dict[str, bytes] = {}

    @functools.cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of ids that merge, in order, and what they merge to; only encoding needs them."""
        ranks, pairs = self.ranks, {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.array(sorted(pairs), np.int64)
        return keys, np.array([pairs[k] for k in keys.tolist()], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, merged = self.pairs
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return np.where(keys[at] == key, merged[at], NONE)

    def _merge_many(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces of one length: in each round, every piece merges its lowest pair."""
        ids = self.single[np.frombuffer(b"".join(pieces), np.uint8).reshape(len(pieces), -1)]
        order, out = np.arange(len(pieces)), [b""] * len(pieces)
        rank = self._rank(ids[:, :-1], ids[:, 1:])
        while len(ids):
            at = rank.argmin(axis=1) if rank.shape[1] else np.zeros(len(ids), np.int64)
            rows = np.arange(len(ids))
            low = rank[rows, at] if rank.shape[1] else np.full(len(ids), NONE)
            done = low == NONE
            for k, x in zip(order[done].tolist(), ids[done]):
                out[k] = x.tobytes()
            if done.all():
                break
            ids, rank, at, low, order = ids[~done], rank[~done], at[~done], low[~done], order[~done]
            rows, width = np.arange(len(ids)), ids.shape[1] - 1
            ids[rows, at] = low
            keep = np.arange(width + 1) != at[:, None] + 1
            ids = ids[keep].reshape(len(ids), width)
            rank = rank[np.arange(width) != at[:, None]].reshape(len(ids), width - 1)
            left, right = at > 0, at < width - 1
            rank[rows[left], at[left] - 1] = self._rank(ids[rows[left], at[left] - 1], ids[rows[left], at[left]])
            rank[rows[right], at[right]] = self._rank(ids[rows[right], at[right]], ids[rows[right], at[right] + 1])
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """Ids of one long piece, in time that grows with n log n."""
        ids = [self.ranks[piece[i:i + 1]] for i in range(len(piece))]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(ids):
                rank = self.ranks.get(self.tokens[ids[i]] + self.tokens[ids[after[i]]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, ids[i], ids[after[i]]))

        for i in range(len(ids)):
            offer(i)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return np.array([x for x in ids if x >= 0], np.int32).tobytes()

    def _learn(self, pieces: set[str]) -> None:
        """Put the ids of new pieces into the cache."""
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode()
            if data in self.ranks:
                self.cache[piece] = self.ranks[data].to_bytes(4, "little")
            else:
                by_length.setdefault(len(data), []).append((piece, data))
        for length, group in by_length.items():
            if length > LONG_PIECE:
                self.cache.update((piece, self._merge_long(data)) for piece, data in group)
            else:
                self.cache.update(zip([p for p, _ in group], self._merge_many([d for _, d in group])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids, as little-endian unsigned 32-bit integers."""
        whole = "".join(texts)
        if not whole:
            return [b""] * len(texts)
        lengths = np.array([len(x) for x in texts])
        begins = np.cumsum(lengths) - lengths
        points = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        cuts = piece_starts(points, begins[lengths > 0])
        edges = np.append(cuts, len(whole))
        codes, firsts = same_spans(points, edges[:-1], edges[1:])
        pieces = [whole[a:b] for a, b in zip(edges[firsts].tolist(), edges[firsts + 1].tolist())]
        new = {piece for piece in pieces if piece not in self.cache}
        if len(self.cache) + len(new) > CACHED_PIECES:
            self.cache.clear()
            new = set(pieces)
        self._learn(new)
        known = [self.cache[piece] for piece in pieces]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        ids = gather(np.frombuffer(b"".join(known), np.uint32), np.cumsum(sizes) - sizes, sizes, codes)
        ends = np.append(0, np.cumsum(sizes[codes]))[np.searchsorted(cuts, np.append(begins, len(whole)))].tolist()
        return [ids[a:b].tobytes() for a, b in zip(ends, ends[1:])]

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """The bytes that each text's token ids stand for; the tokens' widths give every token its offset."""
        ids = np.frombuffer(b"".join(texts), np.uint32)
        data = gather(self.flat, self.starts, self.widths, ids)
        ends = np.append(0, np.cumsum(self.widths[ids], dtype=np.int64))
        at = ends[np.append(0, np.cumsum([len(x) // 4 for x in texts]))].tolist()
        return [data[a:b].tobytes() for a, b in zip(at, at[1:])]


@functools.lru_cache(maxsize=2)
def _encoder(data: bytes) -> BytePairEncoder:
    return BytePairEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())})


def _vocabulary(spark: SparkSession, path: str | None):
    """The vocabulary file as a broadcast; its size doesn't depend on the data."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None, decoded: bool = False) -> DataFrame:
    """Token ids of every whole text: ``id``, ``ids``, ``widths``.

    ``ids`` holds little-endian unsigned 32-bit integers; ``widths`` holds one
    byte per token, the number of text bytes it stands for, so that running
    sums give the tokens' offsets in the UTF-8 text. With ``decoded``, the same
    pass also returns the bytes that the ids stand for. ``vocabulary`` names a
    file of base64 tokens and ranks (default: the 50k vocabulary in the folder
    TOKENIZER_DIR). Null and empty texts have no tokens; repeated rows are
    encoded each; other columns are left out; an empty table gives no rows.
    """
    data = _vocabulary(df.sparkSession, vocabulary)
    names = ["id", "ids", "widths", "decoded"][:3 + decoded]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(data.value)
        for batch in batches:
            at = 0
            for part in slices(batch.column(1), 1_000_000):
                ids = encoder.encode([x.decode() for x in part])
                widths = [encoder.widths[np.frombuffer(x, np.uint32)].tobytes() for x in ids]
                columns = [ids, widths, encoder.decode(ids)] if decoded else [ids, widths]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), *(pa.array(x, pa.binary()) for x in columns)], names)
                at += len(part)

    kind = df.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"id {kind}", *(f"{name} binary" for name in names[1:])])
    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with a binary column ``decoded``: the UTF-8 text that its ``ids`` stand for."""
    data = _vocabulary(encoded.sparkSession, vocabulary)

    @F.arrow_udf("binary")
    def text(ids: pa.Array) -> pa.Array:
        encoder = _encoder(data.value)
        return pa.array([x for part in slices(ids, 1_000_000) for x in encoder.decode(part)], pa.binary())

    return encoded.withColumn("decoded", text.asNondeterministic()("ids"))


def encode_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text, one row per row of ``df``."""
    done = encode(df, id_col, text_col, vocabulary, decoded=True)
    return done.select(F.col("id").alias("doc_id"), (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests that can be compared with other encoders."""
    return encode_documents(documents(spark, folder))
