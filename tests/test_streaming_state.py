"""The per-batch state of the row-ordered stream jobs: copies in later batches are dropped,
watermarks carry across batches, and a replayed batch gives the same result."""

from pyspark.sql import functions as F

from offerlens.streaming.common import OrderedBatch, kept_by_watermark

SCHEMA = "row_id long, person string, event string, value string, time int"


def rows(spark, data):
    return spark.createDataFrame([(i, p, "transaction", "{'amount': 1}", t) for i, p, t in data], SCHEMA)


def test_copies_across_batches_and_replay(spark, tmp_path):
    state = OrderedBatch(str(tmp_path / "state"))
    b0 = rows(spark, [(1, "a", 10), (2, "b", 100), (2, "b", 100)])
    new0 = state.new_rows(b0, 0)
    assert sorted(r.row_id for r in new0.collect()) == [1, 2]
    seen0 = {r.row_id: r.seen for r in state.with_seen(new0, 0).collect()}
    assert seen0 == {1: None, 2: 10}
    state.commit(new0, 0)

    # batch 1 repeats row 2 and holds a row far behind the watermark
    b1 = rows(spark, [(2, "b", 100), (3, "c", 40), (4, "d", None), (5, "e", 60)])
    for attempt in range(2):
        new1 = state.new_rows(b1, 1)
        assert sorted(r.row_id for r in new1.collect()) == [3, 4, 5]
        seen1 = state.with_seen(new1, 1)
        assert {r.row_id: r.seen for r in seen1.collect()} == {3: 100, 4: 100, 5: 100}
        kept = sorted(r.row_id for r in kept_by_watermark(seen1).collect())
        assert kept == [5]
        state.commit(new1, 1)
    ids = spark.read.parquet(state.seen_ids)
    assert ids.groupBy("row_id").count().where(F.col("count") > 1).count() == 0
    assert state.carry(spark, 2) == 100


def test_ingest_restart_neither_loses_nor_repeats_rows(spark, tmp_path):
    import os

    from offerlens.streaming import jobs
    from offerlens.streaming.common import run_until_done

    source, out, ckpt = (str(tmp_path / d) for d in ("source", "out", "ckpt"))
    os.makedirs(source)
    portfolio = spark.createDataFrame([(0, 5, "['web']", 5, 7, "bogo", "o1")],
                                      "row_id long, reward int, channels string, difficulty int, duration int, "
                                      "offer_type string, id string")
    first = [(1, "a", "offer received", "{'offer id': 'o1'}", 0), (2, "b", " Transaction", "{'amount': 2.5}", 1)]
    # made-up later file: a copy of row 2, a new row, and a payload that is not a dict literal
    second = [(2, "b", " Transaction", "{'amount': 2.5}", 1), (3, "c", "offer completed", "{'offer_id': 'zz', 'reward': 5}", 3),
              (4, "d", "transaction", "not a dict", 4)]
    schema = "row_id long, person string, event string, value string, time int"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(str(tmp_path / "f1"))
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(str(tmp_path / "f2"))

    def land(folder, name, stamp):
        part = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        dest = os.path.join(source, name)
        os.replace(os.path.join(folder, part), dest)
        os.utime(dest, (stamp, stamp))

    land(str(tmp_path / "f1"), "chunk-0.parquet", 1_000_000)
    run_until_done(jobs.start_ingest_events(spark, source, portfolio, out, ckpt))
    land(str(tmp_path / "f2"), "chunk-1.parquet", 2_000_000)
    run_until_done(jobs.start_ingest_events(spark, source, portfolio, out, ckpt))

    events = {r.row_id: r for r in jobs.read_ingested_events(spark, out).collect()}
    assert sorted(events) == [1, 2, 3]
    assert events[2].event == "transaction" and events[2].amount == 2.5
    assert events[1].known_offer and not events[3].known_offer and events[3].offer_id == "zz"
    assert [r.row_id for r in jobs.read_quarantined_events(spark, out).collect()] == [4]


def test_a_batch_that_runs_again_after_a_crash_loses_nothing(spark, tmp_path):
    from offerlens.streaming.jobs import _latest, _put
    path = str(tmp_path / "rollup")
    batches = [[("a", 1), ("b", 1)], [("b", 2), ("c", 1)]]
    for batch_id in (0, 1, 1):
        _put(spark.createDataFrame(batches[batch_id], "person string, n int"), path, batch_id)
    half_written = tmp_path / "rollup" / ".spark-staging-x" / "batch_id=2"  # what a crash leaves
    half_written.mkdir(parents=True)
    assert {r.person: r.n for r in _latest(spark, path, "person").collect()} == {"a": 1, "b": 2, "c": 1}


def test_snapshots_replace_the_batches_before_them(spark, tmp_path, monkeypatch):
    from offerlens.streaming import jobs
    monkeypatch.setattr(jobs, "SNAPSHOT_EVERY", 2)
    path = str(tmp_path / "rollup")
    want = {}
    for batch_id in (0, 1, 1, 2, 3, 3, 4):  # two batches run again
        changed = {f"p{k}": batch_id for k in range(batch_id % 3, 6, 2)} | {f"only{batch_id}": batch_id}
        jobs._put(spark.createDataFrame(list(changed.items()), "person string, n int"), path, batch_id, "person")
        want |= changed
        assert {r.person: r.n for r in jobs._latest(spark, path, "person").collect()} == want
    for file in (tmp_path / "rollup" / "batch_id=0").glob("*.parquet"):
        file.write_bytes(b"no longer read")
    held = jobs._latest(spark, path, "person", schema="person string, n int, batch_id int")
    assert {r.person: r.n for r in held.collect()} == want


def test_state_that_was_never_finished_is_empty(spark, tmp_path):
    """A first batch without rows, and folders that a stop in the first write leaves behind."""
    state = OrderedBatch(str(tmp_path / "state"))
    state.commit(state.new_rows(rows(spark, []), 0), 0)
    for path in (state.seen_ids, state.progress):
        (tmp_path / path / "_temporary" / "0").mkdir(parents=True, exist_ok=True)
    new = state.new_rows(rows(spark, [(1, "a", 10), (2, "b", 4)]), 1)
    assert {r.row_id: r.seen for r in state.with_seen(new, 1).collect()} == {1: None, 2: 10}
    assert state.carry(spark, 1) is None


def test_each_expired_offer_is_alerted_once(spark, tmp_path):
    """Made-up log in three files: one offer runs out unused, one is completed in time, one too late, one is still open."""
    from offerlens.streaming import jobs
    from offerlens.streaming.common import run_until_done

    source, out, checkpoint = (str(tmp_path / d) for d in ("source", "out", "checkpoint"))
    portfolio = spark.createDataFrame([("o", "bogo", 2), ("i", "informational", 1)], "id string, offer_type string, duration int")
    event = lambda k, person, kind, time, offer="o": (k, person, f" {kind.title()}", "{'offer id': '%s'}" % offer, time)
    files = [[event(1, "a", "offer received", 0), event(2, "b", "offer received", 0), event(3, "c", "offer received", 1), event(4, "a", "offer received", 1, "i")],
             [event(1, "a", "offer received", 0), event(5, "b", "offer completed", 48), event(6, "c", "offer completed", 60), event(7, None, "transaction", 97)],
             [event(8, "a", "offer completed", 40), event(9, "d", "offer received", 120), event(10, "d", "transaction", 168), event(11, "e", "transaction", None)]]
    sent = []
    for part in files:
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):  # the second run finds nothing new
            run_until_done(jobs.start_expired_offers(spark, source, portfolio, out, checkpoint))
        sent.append(sorted((r.row_id, r.expires_at) for r in jobs.read_expired_offers(spark, out).collect()))
    assert sent == [[], [(1, 48)], [(1, 48), (3, 49)]]
