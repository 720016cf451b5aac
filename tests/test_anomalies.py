"""Isolation Forest scores on small made-up expenses."""

import datetime as dt

from ledgerspark.operators.anomalies import unusual_expenses

SCHEMA = "raw_id long, account_id long, transaction_date date, category_code string, amount decimal(12,2), is_expense int"


def expenses(spark, amounts):
    from decimal import Decimal
    return spark.createDataFrame([(i, 1, dt.date(2025, 9, 1) + dt.timedelta(i % 7), "FOOD", Decimal(a), 1)
                                  for i, a in enumerate(amounts)], SCHEMA)


def test_an_outlier_scores_highest_and_equal_facts_alike(spark):
    got = unusual_expenses(expenses(spark, [-20 - i % 5 for i in range(350)] + [-9000])).collect()
    score = {r.raw_id: r.anomaly_score for r in got}
    assert len(got) == 351 and all(0 < s < 1 for s in score.values())
    assert max(score, key=score.get) == 350 and score[350] > 0.7
    assert score[0] == score[35] == score[70]


def test_few_or_no_expenses(spark):
    assert unusual_expenses(expenses(spark, [-5]).filter("raw_id > 0")).count() == 0
    assert [r.anomaly_score for r in unusual_expenses(expenses(spark, [-5])).collect()] == [0.5]
    assert [r.anomaly_score for r in unusual_expenses(expenses(spark, [0, 0])).collect()][0] > 0
