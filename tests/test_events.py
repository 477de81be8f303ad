import pytest

from offerlens.plans import events_jobs as EV
from tests.conftest import check_against_sql


@pytest.mark.parametrize("job,sql,keys", [
    (EV.parse_event_payload, EV.PARSE_EVENT_PAYLOAD_SQL, ["row_id"]),
    (EV.join_events_offers, EV.JOIN_EVENTS_OFFERS_SQL, ["row_id"]),
    (EV.join_events_profiles, EV.JOIN_EVENTS_PROFILES_SQL, ["row_id", "profile_row_id"]),
])
def test_jobs_match_sql(spark, folder, job, sql, keys):
    check_against_sql(job(spark, folder), sql, folder, keys)


def _payloads(spark, values):
    rows = [(i, "p", "offer received", v, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "row_id long, person string, event string, value string, time int")


def test_payload_key_spellings_and_quotes(spark):
    df = _payloads(spark, ["{'offer id': 'a'}", "{'offer_id': 'b', 'reward': 5}", '{"offer id": "c"}',
                           "{'amount': 0.5, 'note': 'café 🙂'}"])
    got = {r.row_id: (r.offer_id, r.amount, r.reward) for r in EV.parse_event_payload_from(df).collect()}
    assert got == {0: ("a", None, None), 1: ("b", None, 5), 2: ("c", None, None), 3: (None, 0.5, None)}


def test_malformed_payload_fails_the_job(spark):
    df = _payloads(spark, ["{'offer id': 'a'}", "not a dict"])
    with pytest.raises(Exception):
        EV.parse_event_payload_from(df).collect()


def test_repeated_rows_count_once(spark):
    rows = [(1, "p", "offer received", "{'offer id': 'a'}", 3)] * 3 + [(2, "q", "transaction", "{'amount': 1}", 4)]
    df = spark.createDataFrame(rows, "row_id long, person string, event string, value string, time int")
    assert EV.parse_event_payload_from(df).count() == 2


def test_hot_customer_join_keeps_every_row(spark):
    from offerlens.operators.joins import skew_safe_join
    # made-up events where one customer holds half the rows
    events = spark.createDataFrame([(i, "hot" if i % 2 == 0 else f"c{i}") for i in range(4000)] + [(9999, None)],
                                   "row_id long, person string")
    profiles = spark.createDataFrame([("hot", 1), ("hot", 2), ("c1", 3)], "id string, profile_row_id long")
    joined = skew_safe_join(events, profiles, "person", "id", "left").toPandas()
    plain = events.join(profiles, events.person == profiles.id, "left").toPandas()
    assert len(joined) == len(plain) == 2000 * 2 + 2000 + 1
    key = ["row_id", "profile_row_id"]
    a = joined[key].sort_values(key, na_position="first").reset_index(drop=True)
    b = plain[key].sort_values(key, na_position="first").reset_index(drop=True)
    assert a.equals(b)
