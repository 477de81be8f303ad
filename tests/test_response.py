"""Completion curves, channel credit and corrected scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.plans import channels, curves
from offerlens.session import output_dir
from offerlens.sources.tables import read_tables
from tests.conftest import check_against_sql


@pytest.mark.parametrize("job,sql,keys", [
    (curves.offer_completion_curves, curves.OFFER_COMPLETION_CURVES_SQL, ["offer_id", "hours"]),
    (channels.credit_channels, channels.CREDIT_CHANNELS_SQL, ["row_id"]),
])
@pytest.mark.parametrize("name", ["sf0.01", "sf0.001"])
def test_jobs_match_sql(spark, folder, job, sql, keys, name):
    folder = folder.replace("sf0.01", name)
    assert len(check_against_sql(job(spark, folder), sql, folder, keys)) > 0


def test_open_offers_are_counted_while_watched(spark):
    """Made-up log of 100 hours: two receipts completed after 10 hours, one after 30; one leaves after 20, when the log ends."""
    offer = lambda key: "{'%s': 'o'}" % key
    rows = [("a", "offer received", "offer id", 0), ("a", "offer completed", "offer_id", 10), ("b", "offer received", "offer id", 5),
            ("b", "offer completed", "offer_id", 15), ("c", "offer received", "offer id", 0), ("c", "offer completed", "offer_id", 30),
            ("d", "offer received", "offer id", 80), ("e", "offer received", "offer id", 0), ("e", "offer completed", "offer_id", 100)]
    log = spark.createDataFrame([(k, p, e, offer(key), t) for k, (p, e, key, t) in enumerate(rows)],
                                "row_id long, person string, event string, value string, time int")
    portfolio = spark.createDataFrame([("o", "bogo", 2)], "id string, offer_type string, duration int")
    got = {r.hours: (r.at_risk, r.completed, round(r.completed_share, 9)) for r in curves.offer_completion_curves_from(log, portfolio).collect()}
    assert got == {10: (5, 2, 0.4), 30: (2, 1, 0.7)}


def test_channel_report_counts_messages_once(spark, folder):
    deliveries, transcript = read_tables(spark, folder, "deliveries", "transcript")
    out = output_dir(spark, "credit")
    got = channels.credit_channels_from(deliveries, transcript, out)
    report = spark.read.parquet(out).toPandas()
    assert sorted(report.channel) == ["email", "mobile", "social", "web"]
    assert report.sent.sum() == deliveries.select("message_id").distinct().count()
    assert report.completions.sum() == got.where("message_id is not null").count() > 0


def plain_isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Pools neighbours until the values never fall."""
    blocks = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return np.concatenate([np.full(n, v) for v, _, n in blocks])
