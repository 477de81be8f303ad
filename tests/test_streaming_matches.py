"""Views and purchases matched while both stream in."""

import ast

from offerlens.streaming import matches
from offerlens.streaming.common import run_until_done


def test_matches_equal_a_plain_search_and_survive_restarts(spark, tmp_path):
    """Made-up log in files that land one by one; the stream stops after each."""
    source, out, checkpoint = (str(tmp_path / d) for d in ("source", "out", "checkpoint"))
    view = lambda k, person, time, offer="o": (k, person, "offer viewed", "{'offer id': '%s'}" % offer, time)
    buy = lambda k, person, time, amount=1.5: (k, person, "transaction", "{'amount': %s}" % amount, time)
    files = [
        [view(1, "a", 10), view(2, "a", 12, "p"), buy(3, "a", 15), buy(3, "a", 15), buy(4, "a", 15, 2), buy(5, "a", 9), buy(6, "b", 15), view(7, "b", 16)],
        [buy(8, "a", 34), buy(9, "a", 36), buy(10, "a", 37), buy(3, "a", 15), buy(11, "c", 40), view(12, "c", 40), buy(13, None, 40), buy(14, "c", None)],
        [buy(15, "z", 200)],
        [view(16, "a", 14, "late"), buy(17, "z", 300)],
    ]
    for part in files:
        spark.createDataFrame(part, "row_id long, person string, event string, value string, time int").coalesce(1).write.mode("append").parquet(source)
        run_until_done(matches.start_view_purchases(spark, source, out, checkpoint))
    in_time = {row for part in files for row in part if row[0] != 16 and row[1] is not None and row[4] is not None}
    want = {}
    for _, person, event, value, at in in_time:
        for _, buyer, kind, amount, hour in in_time:
            if event == "offer viewed" and kind == "transaction" and person == buyer and at <= hour <= at + matches.WITHIN_HOURS:
                key = (person, ast.literal_eval(value)["offer id"], at, hour)
                n, spend = want.get(key, (0, 0))
                want[key] = (n + 1, spend + ast.literal_eval(amount)["amount"])
    got = [((r.person, r.offer_id, r.viewed_at, r.bought_at), (r.purchases, float(r.spend))) for r in matches.read_view_purchases(spark, out).collect()]
    assert len(got) == len(dict(got)) and dict(got) == want and len(want) == 6
