"""Katz backoff against a plain model in dictionaries."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.llm import katz


def plain_scores(rows: list[tuple]) -> dict:
    """The same model, one token at a time."""
    texts = {key: [*(text or "").lower().split(), ""] for key, text, _ in rows}
    train = [texts[key] for key, _, learn in rows if learn]
    words = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip(["", *t], t))
    after = defaultdict(list)
    for u, w in pairs:
        after[u].append(w)
    having = lambda counts: np.array([sum(c == r for c in counts.values()) for r in range(1, katz.DISCOUNTED + 2)])
    model = katz.WordModel(sum(words.values()), len(words), having(words).tolist())
    alone = lambda w: float(model.probability(np.array([words[w]]))[0])
    factor = katz.discounts(having(pairs).astype(float))
    share = lambda u, w: factor[min(pairs[u, w], katz.DISCOUNTED + 1)] * pairs[u, w] / (words[u] + 1)
    assert math.isclose(sum(map(alone, words)) + alone("never seen"), 1)

    def probability(u: str, w: str) -> float:
        if pairs[u, w]:
            return share(u, w)
        weight = (1 - sum(share(u, x) for x in after[u])) / (1 - sum(alone(x) for x in after[u])) if words[u] else 1
        return weight * alone(w)

    for u in [*list(words)[:5], "never seen"]:
        assert math.isclose(sum(probability(u, w) for w in words) + probability(u, "never seen"), 1)
    base = lambda w: math.log10((words[w] + 1) / (sum(words.values()) + len(words) + 1))
    return {key: (len(t), sum(words[w] > 0 for w in t), sum(map(base, t)), sum(math.log10(probability(u, w)) for u, w in zip(["", *t], t)))
            for key, t in texts.items()}


@pytest.mark.parametrize(("parts", "common"), [(1, 1000), (1, 5), (7, 1000), (7, 5)])
def test_scores_against_plain_model(spark, parts, common):
    rng = random.Random(8)
    vocabulary = [f"Wé{k}" for k in range(60)]  # made up
    rows = [(k, " ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(60)], k=rng.randint(0, 40))), k % 4 > 0) for k in range(120)]
    rows += [(200, None, True), (201, "", False), (202, "unknown words only", False), (203, "a " * 3000, False)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, learn boolean, score string").repartition(3)
    want = plain_scores(rows)
    got = {r.id: r for r in katz.katz_scores(df, F.col("learn"), parts=parts, common=common).collect()}
    assert set(got) == set(want)
    for key, (tokens, known, base, score) in want.items():
        r = got[key]
        assert (r.n_tokens, r.n_known) == (tokens, known)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isclose(r.score, score, rel_tol=1e-9), (key, r.score, score)
    assert katz.katz_scores(df.limit(0), F.col("learn")).count() == 0
