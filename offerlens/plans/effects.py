"""How much viewing an offer changes what customers spend while it is open.

Viewers differ from other customers beforehand, so their spend can't simply be
compared. Per offer, one model tells how likely a customer is to view it, two
more what viewers and others spend. Each customer's modelled difference is
corrected by the models' errors, weighted by the chance of being seen in that
group (augmented inverse probability weighting). The mean is right if either
the chances or the spends are modelled well.

All offers are fitted together: each step is one pass over the cases, whose
tasks return sums of a fixed size per offer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.scalar import coerce_numeric, date_to_epoch
from offerlens.operators.joins import bounded_broadcast
from offerlens.plans.campaign import hourly_spend, offer_hours, spent
from offerlens.plans.events import parsed_events
from offerlens.plans.offers import EVENTS_CTE
from offerlens.session import checkpointed
from offerlens.sources.tables import read_tables

NUMBERS = ["age", "income", "member_day", "earlier"]
GENDERS = ("F", "M")
KNOTS = (0.2, 0.4, 0.6, 0.8)
LEAST_CHANCE = 0.02  # chances are kept this far from 0 and 1
STEPS = 12
Fits = dict[str, np.ndarray]


def view_cases(transcript: DataFrame, portfolio: DataFrame, profile: DataFrame) -> DataFrame:
    """One row per received offer of a customer with one profile record, gender and income: whether they viewed it, and spends."""
    offers = bounded_broadcast(portfolio.select(F.col("id").alias("offer_id"), "duration"))
    people = profile.groupBy(F.col("id").alias("person")).agg(F.count(F.lit(1)).alias("records"), *[F.first(c).alias(c) for c in ("gender", "age", "income", "became_member_on")])
    people = (people.where("records = 1 and gender is not null and income is not null")
              .select("person", F.upper(F.trim("gender")).alias("gender"), coerce_numeric("age").alias("age"), "income",
                      date_to_epoch("became_member_on").cast("double").alias("member_day")))
    received = (parsed_events(transcript, "person", "event", "time", "offer_key").where(F.col("event") == "offer received")
                .dropna(subset=["person", "time"]).select("person", F.col("offer_key").alias("offer_id"), "time").join(offers, "offer_id"))
    views = offer_hours(transcript, "offer viewed", F.col("offer_key"))
    start, end = F.col("time"), F.col("time") + 24 * F.col("duration")
    viewed = F.exists("hours", lambda x: (x.offer_id == F.col("offer_id")) & x.hour.between(start, end))
    return (received.join(people, "person").join(views, "person", "left").join(hourly_spend(transcript), "person", "left")
            .select("offer_id", F.coalesce(viewed, F.lit(False)).cast("double").alias("viewed"), (spent(start, end) / 100).alias("spend"),
                    "gender", "age", "income", "member_day", (spent(F.lit(-1), start - 1) / 100).alias("earlier")))


def _totals(cases: DataFrame, measure: Callable[[str, pd.DataFrame], np.ndarray]) -> Fits:
    """Per offer, the sum over all its cases of what ``measure`` makes of some of them: an array of fixed size."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            for offer, own in frame.groupby("offer_id"):
                sums[offer] = sums.get(offer, 0) + measure(offer, own)
        yield pd.DataFrame({"offer_id": list(sums), "values": list(sums.values())})

    parts = cases.mapInPandas(run, "offer_id string, values array<double>")
    added = parts.select("offer_id", F.posexplode("values")).groupBy("offer_id", "pos").agg(F.sum("col").alias("v"))
    rows = added.groupBy("offer_id").agg(F.sort_array(F.collect_list(F.struct("pos", "v"))).alias("values")).collect()
    return {r.offer_id: np.array([x.v for x in r["values"]]) for r in rows}


def _covariates(knots: np.ndarray) -> Callable[[pd.DataFrame], np.ndarray]:
    """Turns cases into a matrix: an intercept, genders, and each number as a line that may bend at its quantiles."""
    centre, scale = knots.mean(axis=1), np.maximum(np.ptp(knots, axis=1), 1e-9)

    def matrix(frame: pd.DataFrame) -> np.ndarray:
        columns = [np.ones(len(frame)), *((frame.gender == g).to_numpy(float) for g in GENDERS)]
        for k, name in enumerate(NUMBERS):
            x = np.clip((frame[name].to_numpy(float) - centre[k]) / scale[k], -20, 20)
            missing = np.isnan(x)
            x = np.where(missing, 0, x)
            columns += [missing.astype(float), x, *(np.maximum(x - (knot - centre[k]) / scale[k], 0) for knot in knots[k])]
        return np.column_stack(columns)

    return matrix


def _solve(square: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Coefficients, held back a little so that they exist for few cases too."""
    hold = np.full(len(right), 1.0)
    hold[0] = 1e-6
    return np.linalg.solve(square + np.diag(hold), right)


def view_effects(cases: DataFrame) -> DataFrame:
    """Per offer of ``cases``: number of cases and views, plain difference of mean spends, effect and its standard error."""
    plain = (cases.groupBy("offer_id").agg(F.count(F.lit(1)).alias("cases"), F.sum("viewed").cast("long").alias("viewed"),
                                           (F.avg(F.when(F.col("viewed") == 1, F.col("spend"))) - F.avg(F.when(F.col("viewed") == 0, F.col("spend")))).alias("difference")))
    both = {r.offer_id for r in plain.where("difference is not null").collect()}
    result = "offer_id string, effect double, std_error double"
    if not both:
        return plain.join(cases.sparkSession.createDataFrame([], result), "offer_id", "left")
    cases = cases.where(F.col("offer_id").isin(list(both)))
    found = cases.agg(*[F.percentile_approx(c, list(KNOTS)).alias(c) for c in NUMBERS]).first()
    matrix = _covariates(np.array([found[c] or [0.0] * len(KNOTS) for c in NUMBERS], float))
    size = matrix(pd.DataFrame({"gender": ["F"], **{c: [0.0] for c in NUMBERS}})).shape[1]

    def products(x: np.ndarray, weight: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.append((x.T @ (x * weight[:, None])).ravel(), x.T @ right)

    def spends(offer: str, own: pd.DataFrame) -> np.ndarray:
        x, seen, spend = matrix(own), own.viewed.to_numpy(), own.spend.to_numpy()
        return np.concatenate([products(x, seen, seen * spend), products(x, 1 - seen, (1 - seen) * spend)])

    cut = lambda sums: _solve(sums[:size * size].reshape(size, size), sums[size * size:])
    outcome = {offer: [cut(part) for part in np.split(sums, 2)] for offer, sums in _totals(cases, spends).items()}
    chance = {offer: np.zeros(size) for offer in outcome}
    for _ in range(STEPS):
        def newton(offer: str, own: pd.DataFrame) -> np.ndarray:
            x = matrix(own)
            line = np.clip(x @ chance[offer], -15, 15)
            p = 1 / (1 + np.exp(-line))
            return products(x, p * (1 - p), p * (1 - p) * line + own.viewed.to_numpy() - p)

        better = {offer: cut(sums) for offer, sums in _totals(cases, newton).items()}
        moved = max(np.abs(better[offer] - chance[offer]).max() for offer in better)
        chance = better
        if moved < 1e-3:
            break

    def corrected(offer: str, own: pd.DataFrame) -> np.ndarray:
        x, seen, spend = matrix(own), own.viewed.to_numpy(), own.spend.to_numpy()
        p = np.clip(1 / (1 + np.exp(-np.clip(x @ chance[offer], -15, 15))), LEAST_CHANCE, 1 - LEAST_CHANCE)
        one, other = (x @ b for b in outcome[offer])
        gain = one - other + seen * (spend - one) / p - (1 - seen) * (spend - other) / (1 - p)
        return np.array([len(gain), gain.sum(), (gain ** 2).sum()])

    rows = [(offer, float(total / n), float(np.sqrt(max(squares / n - (total / n) ** 2, 0) / n)))
            for offer, (n, total, squares) in _totals(cases, corrected).items()]
    return plain.join(F.broadcast(cases.sparkSession.createDataFrame(rows, result)), "offer_id", "left")


def measure_view_effect_from(transcript: DataFrame, portfolio: DataFrame, profile: DataFrame) -> DataFrame:
    return view_effects(checkpointed(view_cases(transcript, portfolio, profile)))


def measure_view_effect(spark: SparkSession, folder: str) -> DataFrame:
    return measure_view_effect_from(*read_tables(spark, folder, "transcript", "portfolio", "profile"))


# SQL (DuckDB) for what is plainly counted: cases, views and the difference of means.
VIEWED_CASES_SQL = "WITH " + EVENTS_CTE + """,
e AS (SELECT * FROM ev WHERE person IS NOT NULL AND time IS NOT NULL),
people AS (SELECT id FROM profile GROUP BY id HAVING count(*) = 1 AND count(gender) = 1 AND count(income) = 1),
c AS (SELECT e.row_id, e.offer_key AS offer_id, e.person, e.time, e.time + 24 * p.duration AS until
      FROM e JOIN portfolio p ON p.id = e.offer_key JOIN people ON people.id = e.person WHERE e.event = 'offer received'),
s AS (SELECT c.row_id, sum(t.amount) AS spend FROM c JOIN e t ON t.event = 'transaction' AND t.person = c.person
      AND t.time BETWEEN c.time AND c.until GROUP BY c.row_id),
v AS (SELECT DISTINCT c.row_id FROM c JOIN e t ON t.event = 'offer viewed' AND t.person = c.person AND t.offer_key = c.offer_id
      AND t.time BETWEEN c.time AND c.until)
SELECT offer_id, count(*) AS cases, count(v.row_id) AS viewed,
       avg(COALESCE(spend, 0)) FILTER (v.row_id IS NOT NULL) - avg(COALESCE(spend, 0)) FILTER (v.row_id IS NULL) AS difference
FROM c LEFT JOIN s USING (row_id) LEFT JOIN v USING (row_id) GROUP BY offer_id"""
