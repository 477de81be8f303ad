"""Response subtotals, customer visits and the scores in force."""

import datetime

import pytest

from offerlens.plans import subtotals, validity, visits
from tests.conftest import check_against_sql


@pytest.mark.parametrize("job,sql,keys", [
    (subtotals.response_subtotals, subtotals.RESPONSE_SUBTOTALS_SQL, ["split_by", *subtotals.BY]),
    (visits.customer_visits, visits.CUSTOMER_VISITS_SQL, ["person", "first_time"]),
    (validity.score_validity, validity.SCORE_VALIDITY_SQL, ["model_version", "person", "valid_from"]),
])
def test_jobs_match_sql(spark, folder, job, sql, keys):
    assert len(check_against_sql(job(spark, folder), sql, folder, keys)) > 0


def test_unknown_values_are_no_subtotals(spark):
    """Made-up log: one message to a customer without gender, one to a woman; the first is opened and earns a completion."""
    log = spark.createDataFrame([(1, "a", "offer received", "{'offer id': 'o'}", 0), (2, "b", "offer received", "{'offer id': 'o'}", 0)],
                                "row_id long, person string, event string, value string, time int")
    sent = spark.createDataFrame([(10, 1, "Web", 3), (10, 1, "Web", 3), (11, 2, "web", None)], "message_id long, receipt_id long, channel string, opened_at int")
    credited = spark.createDataFrame([(5, 10), (6, None)], "row_id long, message_id long")
    profile = spark.createDataFrame([(0, "a", None, "118"), (1, "b", "f ", "34"), (2, "b", "M", "50")], "row_id long, id string, gender string, age string")
    portfolio = spark.createDataFrame([("o", "bogo")], "id string, offer_type string")
    got = subtotals.response_subtotals_from(sent, credited, log, profile, portfolio).collect()
    assert {(r.gender, r.sent, r.opened, r.completions) for r in got if r.split_by == "gender"} == {(None, 1, 1, 1), ("F", 1, 0, 0)}
    assert [(r.gender, r.sent, r.opened, r.completions) for r in got if r.split_by == ""] == [(None, 2, 1, 1)]
    assert len({r.split_by for r in got}) == 16


def test_visits_merge_up_to_the_gap(spark):
    """Made-up log: purchases 2 hours apart are one visit at a gap of 2, those 3 hours apart are two."""
    buy = lambda k, person, time: (k, person, "transaction", "{'amount': 1.5}", time)
    rows = [buy(1, "a", 0), buy(2, "a", 2), buy(2, "a", 2), buy(3, "a", 4), buy(4, "a", 7), buy(5, None, 1), buy(6, "b", None),
            (7, "a", "offer received", "{'offer id': 'o'}", 6), (8, "c", "offer viewed", "{'offer id': 'o'}", 9)]
    log = spark.createDataFrame(rows, "row_id long, person string, event string, value string, time int")
    got = {(r.person, r.first_time, r.last_time, r.viewed, r.purchases, r.spend) for r in visits.customer_visits_from(log, gap=2).collect()}
    assert got == {("a", 0, 4, 0, 3, 4.5), ("a", 7, 7, 0, 1, 1.5), ("c", 9, 9, 1, 0, 0.0)}


def test_scores_in_force_equal_a_plain_search(spark):
    day = lambda n: datetime.datetime(2026, 9, n)
    log = [(1, "a", "v", 0.5, day(2)), (1, "a", "v", 0.5, day(2)), (2, "a", "v", None, day(4)), (3, "a", "v", float("nan"), day(5)),
           (4, "a", "v", 0.7, day(6)), (5, "a", "v", 0.9, day(6)), (6, "a", "w", 0.1, day(3)), (7, "b", "v", 0.2, day(1))]
    held = validity.score_validity_from(spark.createDataFrame(log, "log_id long, person string, model_version string, logit double, logged_at timestamp"))
    asked = spark.createDataFrame([(p, day(n)) for p in "abc" for n in range(1, 9)], "person string, at timestamp")
    got = {(r.person, r["at"], r.model_version): r.log_id for r in validity.scores_at(held, asked).collect()}
    want = {}
    for key, person, version, logit, at in sorted(log, key=lambda r: (r[4], r[0])):
        want |= {(person, day(n), version): key for n in range(at.day, 9) if logit is not None and logit == logit}
    assert got == want
