"""Language-model scores from word pairs with Katz backoff.

A word that followed its predecessor in training gets its Good-Turing
discounted share of the predecessor's count. What the discounts leave goes to
all other words, in proportion to their own discounted counts, with a weight
that makes each predecessor's probabilities add up to one exactly.

The counts are tables too large for any one machine, so the words go to the
counts and not the other way round. Texts are kept in batches. Each batch asks
for the corpus count of its words once, then sends its distinct word pairs to
the part of the pair table that their first word hashes to. There they are
counted, scored and summed up by text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.text import documents, mixed_bits, saved, slices, span_hashes, word_spans
from offerlens.session import checkpoint_dir

DISCOUNTED = 5  # counts above this are taken as they are
BATCH_TOKENS = 4_000_000
PART_TOKENS = 2_000_000  # about as many tokens' pairs share a part of the pair table
END = np.uint64(0x6A09E667F3BCC909)  # stands for a text's end, and before its first word
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
EXCHANGED = "part long, batch long, kind int, data array<binary>"


def pack(values: np.ndarray) -> bytes:
    """An array in few bytes: bytes of equal rank lie together, where those of small numbers are all zero."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpack(data: bytes, dtype: type) -> np.ndarray:
    """The array that ``pack`` was given."""
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def discounts(having: np.ndarray) -> np.ndarray:
    """Factor for each count from 0 to ``DISCOUNTED`` and one for all above.

    ``having[r - 1]`` is how many n-grams have count r, for r up to
    ``DISCOUNTED`` + 1. Good-Turing estimates, rescaled so that larger counts
    can stay as they are; if too few n-grams make them senseless, half of one
    occurrence is taken off instead.
    """
    r = np.arange(1, DISCOUNTED + 1)
    out = np.ones(DISCOUNTED + 2)
    with np.errstate(all="ignore"):
        rest = (DISCOUNTED + 1) * having[DISCOUNTED] / having[0]
        found = ((r + 1) * having[1:] / having[:-1] / r - rest) / (1 - rest)
    out[1:-1] = found if np.all((found > 0) & (found < 1)) else 1 - 0.5 / r
    return out


class WordModel:
    """Discounted probabilities of single words; all words unknown to training share one."""

    def __init__(self, tokens: int, words: int, having: list[int]):
        self.tokens, self.words = tokens, words
        self.factors = discounts(np.array(having, float))
        known = self.factors[1:-1] @ (np.arange(1, DISCOUNTED + 1) * np.array(having[:-1]))
        above = tokens - np.arange(1, DISCOUNTED + 1) @ np.array(having[:-1])
        self.unknown = max(1 - (known + above) / max(tokens, 1), 1 / (tokens + 1))
        self.scale = (1 - self.unknown) / max((known + above) / max(tokens, 1), 1e-300)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        seen = self.scale * self.factors[np.minimum(counts, DISCOUNTED + 1)] * counts / max(self.tokens, 1)
        return np.where(counts > 0, seen, self.unknown)

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Log-probabilities with one added to every count."""
        return np.log10((counts + 1) / (self.tokens + self.words + 1))


def _batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as batches: ids, training flags, words per text, a code per token, and each code's hash and training count."""
    held: list[tuple] = []
    number = 0

    def batch() -> pa.RecordBatch:
        nonlocal number
        number += 1
        ids, learn, sizes, tokens = (np.concatenate(x) for x in zip(*held))
        codes, words = pd.factorize(tokens)
        often = np.argsort(-np.bincount(codes), kind="stable")  # small codes for common words take fewer bytes
        rank = np.empty(len(words), np.uint32)
        rank[often] = np.arange(len(words))
        codes, words = rank[codes], words[often]
        counts = np.bincount(codes, np.repeat(learn, sizes), len(words)).astype(np.uint32)
        data = [pack(ids), pack(learn), pack(sizes.astype(np.uint32)), pack(codes.astype(np.uint32)), pack(words), pack(counts)]
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId() << 24 | number]), pa.array([int(sizes.sum())]),
                                           pa.array([data], pa.list_(pa.binary()))], ["batch", "tokens", "data"])

    for row in rows:
        at = 0
        for part in slices(row.column(1)):
            data = np.frombuffer(b" ".join([*part, b""]).translate(LOWER), np.uint8)
            starts, ends = word_spans(data)
            upto = np.searchsorted(starts, np.cumsum([len(x) + 1 for x in part]))
            tokens = np.insert(span_hashes(data, starts, ends), upto, END)
            own = row.slice(at, len(part))
            held.append((own.column(0).to_numpy(zero_copy_only=False), own.column(2).to_numpy(zero_copy_only=False).astype(np.uint8),
                         np.diff(np.append(0, upto)) + 1, tokens))
            at += len(part)
            if sum(len(x[3]) for x in held) >= BATCH_TOKENS:
                yield batch()
    if held:
        yield batch()


def _word_counts(batches: DataFrame) -> DataFrame:
    """For each batch the corpus count of each of its words, in their order, and its share of the corpus statistics."""

    def words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows:
            for batch, data in zip(row.column(0).to_pylist(), row.column(1).to_pylist()):
                hashes, counts = unpack(data[4], np.uint64), unpack(data[5], np.uint32)
                for k in range(0, len(hashes), 100_000):
                    own = hashes[k:k + 100_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), batch)), pa.array(np.arange(k, k + len(own), dtype=np.int32)),
                         pa.array(own.view(np.int64)), pa.array(counts[k:k + 100_000].astype(np.int64))], ["batch", "code", "word", "count"])

    word = Window.partitionBy("word")
    total, first = F.col("total"), F.col("first")
    having = [F.count_if(first & (total == r)).alias(f"n{r}") for r in range(1, DISCOUNTED + 2)]
    return (batches.select("batch", "data").mapInArrow(words, "batch long, code int, word long, count long")
            .withColumn("total", F.sum("count").over(word)).withColumn("first", F.min("batch").over(word) == F.col("batch"))
            .groupBy("batch").agg(F.sort_array(F.collect_list(F.struct("code", "total"))).getField("total").alias("totals"),
                                  F.sum(F.when(first, total)).alias("tokens"), F.count_if(first & (total > 0)).alias("words"), *having))


def _exchange(rows: list[tuple]) -> pa.RecordBatch:
    part, batch, kind, data = zip(*rows) if rows else ((), (), (), ())
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(batch, pa.int64()), pa.array(kind, pa.int32()),
                                       pa.array(data, pa.list_(pa.binary()))], ["part", "batch", "kind", "data"])


TEXTS, PAIRS, SUMS, COMMON, HAVING = range(5)  # kinds of exchanged rows
TIMES = [f"n{r}" for r in range(1, DISCOUNTED + 1)]


def _pairs_of(model: WordModel, parts: int, common: float):
    """From batches with word counts: one row with what is known of the texts, and the pairs for each part."""

    def send(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows:
            for batch, data, totals in zip(*(row.column(k).to_pylist() for k in range(3))):
                ids, learn, sizes, codes, words = (unpack(x, t) for x, t in zip(data, (np.int64, np.uint8, np.uint32, np.uint32, np.uint64)))
                totals = np.array(totals, np.int64)
                text = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
                known = np.bincount(text, (totals > 0)[codes], len(sizes)).astype(np.int64)
                base = np.bincount(text, model.base(totals)[codes], len(sizes))
                yield _exchange([(-1 - batch, batch, TEXTS, [pack(ids), pack(sizes), pack(known), pack(base)])])
                before = np.append(codes[-1:], codes[:-1])
                part = mixed_bits(words)
                place = (part % np.uint64(parts)).astype(np.uint32)[before]
                often = np.flatnonzero((totals > common)[before])
                place[often] = mixed_bits(part[before[often]] + part[codes[often]]) % np.uint64(parts)
                # Pairs in the order of their words' counts and, for equal ones, hashes: both then take little room.
                ranked = np.lexsort((words, -totals))
                rank = np.empty(len(words), np.uint64)
                rank[ranked] = np.arange(len(words))
                bits = np.uint64(len(words).bit_length())
                key = (place.astype(np.uint64) << bits | rank[before]) << bits | rank[codes]
                order = np.argsort(key, kind="stable")
                key, place, before, after, text = key[order], place[order], before[order], codes[order], text[order]
                new = np.append(True, key[1:] != key[:-1])
                del key, order
                first = np.flatnonzero(new)
                size = np.diff(np.append(first, len(new))).astype(np.uint32)
                trained = np.add.reduceat(learn[text], first, dtype=np.uint32)
                edges = np.flatnonzero(np.append(True, np.diff(place[first]) != 0)).tolist() + [len(first)]
                out = []
                for a, b in zip(edges, edges[1:]):
                    tokens = slice(first[a], first[b] if b < len(first) else len(new))
                    u, w = before[first[a:b]], after[first[a:b]]
                    heads = np.flatnonzero(np.append(True, u[1:] != u[:-1]))
                    # Each following word goes once, however many pairs it is in.
                    named, following = np.unique(rank[w], return_inverse=True)
                    named = ranked[named]
                    out.append((int(place[first[a]]), batch, PAIRS, [
                        pack(words[u[heads]]), pack(totals[u[heads]]), pack(np.diff(np.append(heads, b - a)).astype(np.uint32)),
                        pack(words[named]), pack(totals[named]), pack(following.astype(np.uint32)), pack(trained[a:b]), pack(size[a:b]),
                        pack(text[tokens].astype(np.uint32))]))
                yield _exchange(out)
    return send


def _counts_of(model: WordModel, common: float):
    """Counts the pairs of one part.

    What depends on the discounts, which all parts share, stays open: how many
    of a text's pairs have each low count, and which pairs wait for their first
    word's backoff weight. The weights of common words have pairs in all parts.
    """

    def count(group: pa.Table) -> pa.Table:
        kind = group.column("kind")[0].as_py()
        if kind == TEXTS:
            return group
        batches, rows = group.column("batch").to_pylist(), group.column("data").to_pylist()
        column = lambda k, kind: np.concatenate([unpack(r[k], kind) for r in rows])
        heads, head_counts, runs = column(0, np.uint64), column(1, np.int64), column(2, np.uint32)
        words, counts = (np.concatenate([unpack(r[k], kind)[unpack(r[5], np.uint32)] for r in rows]) for k, kind in ((3, np.uint64), (4, np.int64)))
        trained, sizes = column(6, np.uint32), column(7, np.uint32)
        history, distinct = pd.factorize(heads)
        before = np.zeros(len(distinct), np.int64)
        before[history] = head_counts
        history = np.repeat(history, runs)
        pair, _ = pd.factorize(mixed_bits(words + mixed_bits(distinct)[history]))
        seen = np.bincount(pair, trained).astype(np.int64)
        one = np.zeros(len(seen), np.int64)
        one[pair] = np.arange(len(pair))
        alone = model.probability(counts[one])
        times = np.stack([np.bincount(history[one[seen == r]], minlength=len(distinct)) for r in range(1, DISCOUNTED + 1)], 1).astype(np.uint32)
        covered = np.bincount(history[one], alone * (seen > 0), len(distinct))
        often = before > common
        logs = np.log10(np.where(seen > 0, seen / (before[history[one]] + 1), alone))[pair]
        low = np.where(seen <= DISCOUNTED, seen, 0)[pair]
        waits = (seen == 0)[pair] & (before > 0)[history]
        having = np.bincount(np.minimum(seen, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2]
        out, at = [(0, 0, HAVING, [pack(x) for x in having.reshape(-1, 1)])], 0
        for batch, r in zip(batches, rows):
            text = unpack(r[8], np.uint32)
            own = slice(at, at + len(unpack(r[7], np.uint32)))
            at = own.stop
            each = lambda values: np.repeat(values[own], sizes[own])
            of_low, left, head = each(low), each(waits), each(history)
            lows = np.bincount(text[of_low > 0].astype(np.int64) * DISCOUNTED + of_low[of_low > 0] - 1, minlength=DISCOUNTED * (int(text.max()) + 1))
            shared, rare = left & often[head], left & ~often[head]
            used, weight = np.unique(head[rare], return_inverse=True)
            out.append((0, batch, SUMS, [pack(np.bincount(text, each(logs))), pack(lows.astype(np.uint32)), pack(text[rare]), pack(weight.astype(np.uint32)),
                                         pack(before[used]), pack(covered[used]), pack(times[used].ravel()), pack(text[shared]), pack(distinct[head[shared]])]))
        if often.any():
            out.append((0, 0, COMMON, [pack(distinct[often]), pack(before[often]), pack(covered[often]), *map(pack, times[often].T.astype(np.int64))]))
        return pa.Table.from_batches([_exchange(out)])
    return count


def _numbers(scored: DataFrame, kind: int, columns: dict[str, type]) -> DataFrame:
    """The exchanged rows of one kind as a table of numbers."""

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows:
            for data in row.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(unpack(x, t)) for x, t in zip(data, columns.values())], list(columns))

    schema = ", ".join(f"{name} {'double' if t is float else 'long'}" for name, t in columns.items())
    return scored.where(F.col("kind") == kind).select("data").mapInArrow(read, schema)


def _waiting(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The common words whose backoff weights a batch waits for."""
    for row in rows:
        for batch, data in zip(row.column(0).to_pylist(), row.column(1).to_pylist()):
            words = np.unique(unpack(data[8], np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), batch)), pa.array(words)], ["batch", "word"])


def backoff_weight(factors: np.ndarray, before: np.ndarray, covered: np.ndarray, times: np.ndarray) -> np.ndarray:
    """What seen words leave of a predecessor's probability, over what unseen words have by themselves.

    ``before`` is the predecessor's count, ``times`` how many words followed it
    once, twice and so on, and ``covered`` their probability as single words.
    """
    r = np.arange(1, DISCOUNTED + 1)
    taken = before - times.reshape(-1, DISCOUNTED) @ (r * (1 - factors[1:-1]))
    return (1 - taken / (before + 1)) / np.maximum(1 - covered, 1e-300)


def _settled(factors: np.ndarray):
    """Applies the discounts to each part's sums; what waits for the weights of common words stays open."""

    def settle(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows:
            for batch, kind, data in zip(*(row.column(k).to_pylist() for k in range(3))):
                if kind == SUMS:
                    sums, before, covered = unpack(data[0], float), unpack(data[4], np.int64), unpack(data[5], float)
                    sums += unpack(data[1], np.uint32).reshape(-1, DISCOUNTED) @ np.log10(factors[1:-1])
                    weights = np.log10(backoff_weight(factors, before, covered, unpack(data[6], np.uint32)))
                    sums += np.bincount(unpack(data[2], np.uint32), weights[unpack(data[3], np.uint32)], len(sums))
                    data = [pack(sums), *data[7:]]
                yield pa.RecordBatch.from_arrays([pa.array([batch]), pa.array([kind], pa.int32()), pa.array([data], pa.list_(pa.binary()))],
                                                 ["batch", "kind", "data"])
    return settle


def katz_scores(df: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", parts: int | None = None,
                common: float | None = None) -> DataFrame:
    """Log-probability (base 10) of every whole text, by counts of those that meet ``learn``.

    Tokens are lower-cased (A-Z) words and one end per text. Returns ``id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (single words, one added to each count) and ``score``. Null
    and empty texts are just an end; repeated rows are counted and scored each;
    a null ``learn`` means no; a null id stays null; other columns are left
    out; an empty table gives no rows. Ids are integers.

    ``parts`` is the number of parts of the pair table (default: by the number
    of tokens). The pairs of words that occur more than ``common`` times are
    spread over all parts (default: an eighth of a part's mean share). Neither
    changes a score.
    """
    spark = df.sparkSession
    none = -(1 << 63)
    rows = df.select(F.coalesce(F.col(id_col).cast("long"), F.lit(none)).alias("id"), F.col(text_col).alias("text"),
                     F.coalesce(learn, F.lit(False)).alias("learn"))
    folder = f"{checkpoint_dir(spark)}/katz-{uuid.uuid4().hex[:12]}"
    rows.mapInArrow(_batches, "batch long, tokens long, data array<binary>").write.parquet(folder)
    batches = spark.read.parquet(folder)
    counted = saved(_word_counts(batches))
    stats = counted.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in counted.columns[2:]]).first()
    model = WordModel(stats[0], stats[1], list(stats[2:]))
    parts = parts or max(4, (batches.agg(F.sum("tokens")).first()[0] or 0) // PART_TOKENS)
    common = common or max(1000, stats[0] / (8 * parts))
    send = _pairs_of(model, parts, common)
    scored = saved(batches.join(counted, "batch").select("batch", "data", "totals").mapInArrow(send, EXCHANGED)
                   .groupBy("part").applyInArrow(_counts_of(model, common), EXCHANGED))
    having = [f"n{r}" for r in range(1, DISCOUNTED + 2)]
    pairs = _numbers(scored, HAVING, dict.fromkeys(having, np.int64)).agg(*[F.coalesce(F.sum(n), F.lit(0)) for n in having]).first()
    factors = discounts(np.array(pairs, float))
    shared = (_numbers(scored, COMMON, {"word": np.int64, "before": np.int64, "covered": float} | dict.fromkeys(TIMES, np.int64))
              .groupBy("word").agg(F.max("before").alias("before"), F.sum("covered").alias("covered"), *[F.sum(n).alias(n) for n in TIMES]))
    weights = scored.where(F.col("kind") == SUMS).select("batch", "data").mapInArrow(_waiting, "batch long, word long").distinct().join(shared, "word")
    total = stats[0]

    def finish(group: pa.Table, weights: pa.Table) -> pa.Table:
        by_kind: dict[int, list[list[bytes]]] = {TEXTS: [], SUMS: []}
        for kind, data in zip(group.column("kind").to_pylist(), group.column("data").to_pylist()):
            by_kind[kind].append(data)
        ids, sizes, known, base = (unpack(x, t) for x, t in zip(by_kind[TEXTS][0], (np.int64, np.uint32, np.int64, float)))
        numbers = {name: weights.column(name).to_numpy() for name in ("word", "before", "covered", *TIMES)}
        logs = pd.Series(np.log10(backoff_weight(factors, numbers["before"], numbers["covered"], np.stack([numbers[n] for n in TIMES], 1))), numbers["word"])
        score = np.zeros(len(ids))
        for sums, text, word in by_kind[SUMS]:
            own = unpack(sums, float)
            score[:len(own)] += own
            score += np.bincount(unpack(text, np.uint32), logs.reindex(unpack(word, np.int64)).to_numpy(), len(ids))
        return pa.table({"id": ids, "n_tokens": sizes.astype(np.int64), "n_known": known, "train_tokens": np.full(len(ids), total, np.int64),
                         "base_score": base, "score": score})

    texts = scored.where(F.col("kind").isin(TEXTS, SUMS)).select("batch", "kind", "data").mapInArrow(_settled(factors), "batch long, kind int, data array<binary>")
    out = texts.groupBy("batch").cogroup(weights.groupBy("batch")).applyInArrow(
        finish, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return out.withColumn("id", F.when(F.col("id") != none, F.col("id")))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score by a model of six sevenths of them; the others are held out."""
    out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = katz_scores(documents(spark, folder), ~out).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", F.coalesce(out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
