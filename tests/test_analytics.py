import pytest


@pytest.mark.parametrize("change", [lambda df: df, lambda df: df.coalesce(1), lambda df: df.limit(0).union(df)])
def test_running_max_over_many_ranges(spark, monkeypatch, change):
    import random

    from offerlens.operators import order
    monkeypatch.setattr(order, "ROWS_PER_RANGE", 300)
    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, rnd.randint(0, 20 + i // 5)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "row_id long, time int").repartition(5)
    got = {r.row_id: r.seen for r in change(order.running_max_before(df, "row_id", "time")).collect()}
    best = None
    for i, t in rows:
        assert got[i] == best, (i, got[i], best)
        if t is not None:
            best = t if best is None else max(best, t)
