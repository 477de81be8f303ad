import pytest

from offerlens.operators.metrics import class_report, confusion_matrix, log_loss


def _scored(spark):
    rows = [(0.0, -1.0), (0.0, 2.0), (1.0, 0.0), (1.0, 1.0), (1.0, 3.0)]
    df = spark.createDataFrame(rows, "completed double, logit double")
    return df.selectExpr("completed", "logit", "CASE WHEN logit > 0 THEN 1.0 ELSE 0.0 END AS prediction")


def test_class_report_small_case(spark):
    rep = {r.name: r for r in class_report(_scored(spark)).collect()}
    assert rep["not completed"].f1 == pytest.approx(0.5)
    assert rep["completed"].f1 == pytest.approx(2 / 3)
    assert rep["macro avg"].f1 == pytest.approx(7 / 12)
    assert rep["weighted avg"].f1 == pytest.approx(0.6)
    assert rep["accuracy"].f1 == pytest.approx(0.6) and rep["accuracy"].precision is None


def test_confusion_small_case(spark):
    cells = {(r.actual, r.predicted): r.n for r in confusion_matrix(_scored(spark)).collect()}
    assert cells == {("not completed", "not completed"): 1, ("not completed", "completed"): 1,
                     ("completed", "not completed"): 1, ("completed", "completed"): 2}


def test_log_loss_never_overflows(spark):
    import math
    df = spark.createDataFrame([(0.0, 1.0)], "logit double, completed double")
    assert log_loss(df).first().log_loss == pytest.approx(math.log(2))
    df = spark.createDataFrame([(-1000.0, 1.0)], "logit double, completed double")
    assert log_loss(df).first().log_loss == pytest.approx(1000.0)
