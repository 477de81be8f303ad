"""The effect of viewing an offer: counts against SQL, and known effects in made-up cases."""

import numpy as np
import pandas as pd
import pytest

from offerlens.plans import effects
from tests.conftest import duck, frames_equal


@pytest.mark.parametrize("name", ["sf0.01", "sf0.001"])
def test_cases_match_sql(spark, folder, name):
    folder = folder.replace("sf0.01", name)
    got = effects.measure_view_effect(spark, folder).toPandas()
    assert list(got.columns) == ["offer_id", "cases", "viewed", "difference", "effect", "std_error"]
    frames_equal(got[["offer_id", "cases", "viewed", "difference"]], duck(folder).sql(effects.VIEWED_CASES_SQL).df(), ["offer_id"], rel=1e-6)
    assert (got.effect.isna() == got.difference.isna()).all() and (got.std_error.isna() == got.difference.isna()).all()


def made_up_cases(rng, offer, n, effect, shape):
    """Customers who view by a chance that depends on what they are like, and spend more the richer they are."""
    age, income = rng.uniform(18, 100, n), rng.uniform(3e4, 1.2e5, n)
    day, earlier = rng.uniform(15000, 20000, n), rng.gamma(1.5, 60, n)
    gender = rng.choice(["F", "M", "O"], n, p=[0.45, 0.5, 0.05])
    z = (income - 7.5e4) / 2.6e4
    chance = {"line": 1 / (1 + np.exp(-1.2 * z)), "step": np.where(income > 8e4, 0.9, 0.1), "hill": 0.1 + 0.8 * np.exp(-z ** 2 * 2)}[shape]
    viewed = (rng.uniform(size=n) < np.clip(chance, 0.1, 0.9)).astype(float)
    base = 40 + 25 * z + 15 * z ** 2 + 0.2 * earlier + 5 * (gender == "F")
    spend = np.maximum(base + rng.normal(0, 20, n), 0) + viewed * effect
    return pd.DataFrame({"offer_id": offer, "viewed": viewed, "spend": spend, "gender": gender, "age": age, "income": income, "member_day": day, "earlier": earlier})


def test_known_effects_are_recovered(spark):
    rng = np.random.default_rng(12)
    truth, frames = {}, []
    for shape in ("line", "step", "hill"):
        for k, effect in enumerate((0.0, 10.0, -5.0)):
            truth[f"{shape}{k}"] = effect
            frames.append(made_up_cases(rng, f"{shape}{k}", 2000, effect, shape))
    frames.append(made_up_cases(rng, "never viewed", 30, 0, "line").assign(viewed=0.0))
    cases = pd.concat(frames)
    cases.loc[cases.index % 50 == 7, ["age", "member_day"]] = np.nan
    got = effects.view_effects(spark.createDataFrame(cases).repartition(3)).toPandas().set_index("offer_id")
    for offer, effect in truth.items():
        r, own = got.loc[offer], cases[cases.offer_id == offer]
        plain = np.sqrt(own[own.viewed == 1].spend.var() / r.viewed + own[own.viewed == 0].spend.var() / (r.cases - r.viewed))
        assert abs(r.effect - effect) <= 4 * r.std_error and r.std_error <= 3 * plain, (offer, r, plain)
    assert abs(got.loc["line0"].difference) > 10  # what a plain comparison would claim
    assert got.loc["never viewed"][["difference", "effect", "std_error"]].isna().all()


def test_no_cases(spark):
    cases = spark.createDataFrame([], "offer_id string, viewed double, spend double, gender string, age double, income double, member_day double, earlier double")
    assert effects.view_effects(cases).count() == 0
