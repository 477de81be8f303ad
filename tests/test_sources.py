"""Round trips through the readers and writers, in a fresh folder per test."""

from offerlens.sources import PORTFOLIO_SCHEMA, read_feature_table, read_indexed_csv, write_splits


def test_indexed_csv_with_empty_index_header_and_missing_tokens(spark, tmp_path):
    path = tmp_path / "portfolio.csv"
    # a made-up catalogue in the layout of the original CSV files
    path.write_text(',reward,channels,difficulty,duration,offer_type,id\n'
                    '0,10,"[\'email\', \'mobile\']",10,7,bogo,ae264e3637204a6fb9bb56bc8210ddfd\n'
                    '1,NA,"[\'web\']",,5,informational,3f207df678b143eea3cee63160fa8bed\n')
    df = read_indexed_csv(spark, str(path), PORTFOLIO_SCHEMA).orderBy("row_id").collect()
    assert [r.row_id for r in df] == [0, 1]
    assert df[0].channels == "['email', 'mobile']" and df[0].reward == 10
    assert df[1].reward is None and df[1].difficulty is None


def test_splits_round_trip(spark, tmp_path):
    rows = [(f"p{i}", i, float(i), 1.0 if i % 2 else 0.0, ["train", "test", "eval"][i % 3]) for i in range(30)]
    df = spark.createDataFrame(rows, "person string, profile_row_id long, f double, completed double, split string")
    out = write_splits(df, str(tmp_path / "splits"), ["person", "profile_row_id", "f", "completed"])
    assert {k: v.count() for k, v in out.items()} == {"train": 10, "test": 10, "eval": 10}
    back = read_feature_table(spark, str(tmp_path / "splits" / "split=eval"),
                              ["person", "profile_row_id", "f", "completed"])
    assert back.count() == 10 and dict(back.dtypes)["f"] == "double"
