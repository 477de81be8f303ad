"""The whole corpus pipeline on a small made-up corpus, with and without usable labels."""

import pytest

import corpus_pipeline


def corpus(spark, folder, toxic):
    """Clean and toxic texts (both made up), a copy, and the labels that ``toxic`` gives them."""
    rows = [(k, " ".join(f"w{(k * 31 + j * 7) % 400}" for j in range(60)) + (" nastyword" if k % 4 == 0 else ""), "en", "ab"[k % 2], 1)
            for k in range(400)]
    rows += [(1000, rows[1][1], "en", "b", 1), (1001, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(r[0], 1, toxic(r[1])) for r in rows[:400]] if toxic else [], "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return {r[0]: r[1] or "" for r in rows}


@pytest.mark.parametrize("labels", ["both", "clean", "toxic", "none"])
def test_pipeline(spark, tmp_path, labels):
    toxic = {"both": lambda t: int("nasty" in t), "clean": lambda t: 0, "toxic": lambda t: 1, "none": None}[labels]
    texts = corpus(spark, tmp_path, toxic)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()}
    assert {k for k, t in texts.items() if "nasty" not in t} <= kept
    assert len(kept) == len(texts) if labels != "both" else not any("nasty" in texts[k] for k in kept)
    got = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()
    assert len(got) > 100 and {r.doc_id for r in got} <= kept
