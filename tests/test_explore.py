import pytest

from offerlens.plans import explore as X
from tests.conftest import check_against_sql


@pytest.mark.parametrize("job,sql,keys", [
    (X.enriched_events, X.ENRICHED_EVENTS_SQL, ["row_id", "profile_row_id"]),
    (X.event_summary_stats, X.EVENT_SUMMARY_STATS_SQL, ["column_name"]),
    (X.event_histograms, X.EVENT_HISTOGRAMS_SQL, ["column_name", "bin"]),
    (X.event_flag_counts, X.EVENT_FLAG_COUNTS_SQL, []),
    (X.event_correlations, X.EVENT_CORRELATIONS_SQL, ["a", "b"]),
    (X.table_shapes_of, X.TABLE_SHAPES_SQL, ["table_name"]),
])
def test_jobs_match_sql(spark, folder, job, sql, keys):
    check_against_sql(job(spark, folder), sql, folder, keys)


def test_histogram_counts_sum_to_non_null(spark, folder):
    from offerlens.sources import read_table
    enriched = X.enriched_events_from(*(read_table(spark, folder, t) for t in ("profile", "portfolio", "transcript")))
    hist = X.event_histograms_from(enriched).toPandas()
    counts = enriched.selectExpr(*[f"count({c}) AS {c}" for c in X.HISTOGRAM_COLUMNS]).first().asDict()
    for c, n in counts.items():
        assert hist[hist.column_name == c].n.sum() == n


def test_explore_events_reports(spark, folder):
    from offerlens.operators.order import split_sizes
    out = X.explore_events(spark, folder).toPandas()
    assert set(out.report) == {"shape", "summary", "histogram", "flags", "correlation"}
    shapes = out[out.report == "shape"].set_index(["item", "metric"])["value"]
    n = X.enriched_events(spark, folder).count()
    train, test, ev = split_sizes(n)
    assert shapes[("dataset", "rows")] == n and shapes[("dataset", "columns")] == len(X.ENRICHED_COLUMNS)
    assert (shapes[("train", "rows")], shapes[("test", "rows")], shapes[("eval", "rows")]) == (train, test, ev)
    corr = out[out.report == "correlation"]
    assert len(corr) == len(X.CORRELATION_COLUMNS) ** 2 and (corr.value.dropna().abs() <= 1).all()
