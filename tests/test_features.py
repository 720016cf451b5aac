"""Per-transaction features on five hand-computed rows and small edge cases."""

import datetime as dt
from decimal import Decimal as D

from ledgerspark.operators import features as feat
from ledgerspark.operators import mart

ROWS = [
    (1, "2025-09-02", "-20.00", "480.00", "DINING", 1),
    (2, "2025-09-05", "-60.00", "420.00", "GROCERIES", 1),
    (3, "2025-09-10", "2000.00", "2420.00", "INCOME", 0),
    (4, "2025-09-12", "-40.00", "2380.00", "GROCERIES", 1),
    (5, "2025-09-17", "-80.00", "2300.00", "HEALTH", 1),
]
# weekday, since payday, 7-day, 30-day, velocity, share, balance change, gap
EXPECTED = {
    1: (1, 30, "20", "20", "20", "0.1000", None, 0),
    2: (4, 2, "80", "80", "80", "0.3000", "-60.00", 3),
    3: (2, 7, "60", "80", "40", "0", "2000.00", 5),
    4: (4, 9, "40", "120", "-40", "0.2000", "-40.00", 2),
    5: (2, 14, "120", "200", "60", "0.4000", "-80.00", 5),
}
SCHEMA = ("raw_id long, account_id long, transaction_date date, amount decimal(12,2), balance decimal(12,2), "
          "category_code string, is_expense int")


def facts(spark, rows=ROWS):
    return spark.createDataFrame([(r, 1, dt.date.fromisoformat(d), D(a), D(b), c, e) for r, d, a, b, c, e in rows],
                                 SCHEMA)


def test_fixture_features(spark):
    got = {r.raw_id: r for r in feat.enrich_transactions(facts(spark)).collect()}
    for rid, (wd, pay, r7, r30, vel, share, chg, gap) in EXPECTED.items():
        r = got[rid]
        assert (r.day_of_week, r.days_since_payday) == (wd, pay), rid
        assert (r.rolling_7d_spend, r.rolling_30d_spend, r.spending_velocity) == (D(r7), D(r30), D(vel)), rid
        assert r.monthly_category_share == D(share), rid
        assert r.balance_change == (None if chg is None else D(chg)), rid
        assert r.days_since_prev_tx == gap, rid


def test_same_day_rows_and_zero_balance(spark):
    rows = [(10, "2026-01-31", "-10.00", "0.00", "GROCERIES", 1), (11, "2026-01-31", "-5.00", "-5.00", "DINING", 1),
            (12, "2026-02-01", "500.00", "495.00", "INCOME", 0), (13, "2026-02-01", "-50.00", "445.00", "RENT", 1)]
    df = facts(spark, rows)
    bc = {r.raw_id: r for r in feat.balance_changes(df).collect()}
    assert bc[10].balance_change is None and bc[11].balance_change == D("-5.00")
    assert bc[11].balance_pct_change is None  # previous balance 0
    assert bc[12].balance_pct_change == D("-10000.0000")
    gaps = {r.raw_id: r.days_since_prev_tx for r in feat.transaction_gaps(df).collect()}
    assert gaps == {10: 0, 11: 0, 12: 1, 13: 0}
    roll = {r.raw_id: r.rolling_7d_spend for r in feat.rolling_spend(df).collect()}
    assert roll == {10: D("15.00"), 11: D("15.00"), 12: D("65.00"), 13: D("65.00")}
    cum = {r.raw_id: r.cumulative_spend for r in feat.cumulative_monthly_spend(df).collect()}
    assert cum == {10: D("10.00"), 11: D("5.00"), 13: D("50.00")}
    norm = {r.raw_id: r.balance_normalized for r in feat.balance_normalized(df).collect()}
    assert norm[11] == D("0") and norm[12] == D("1")


def test_month_over_month_across_year_end(spark):
    rows = [(1, "2025-12-10", "-100.00", "0", "GROCERIES", 1), (2, "2026-01-05", "-150.00", "0", "GROCERIES", 1),
            (3, "2026-03-05", "-10.00", "0", "GROCERIES", 1)]
    m = mart.month_over_month(mart.monthly_spending(facts(spark, rows)))
    got = {(r.year, r.month): (r.mom_change_abs, r.mom_change_pct) for r in m.collect()}
    assert got[(2026, 1)] == (D("50.00"), D("50.0000"))
    assert got[(2026, 3)] == (None, None)  # February has no row


def test_monthly_lags_skip_empty_months(spark):
    rows = [(i, d, "-10.00", "0", "GROCERIES", 1) for i, d in
            enumerate(["2026-01-05", "2026-02-05", "2026-05-05", "2026-06-05"])]
    lags = {r.period % 12: r for r in feat.monthly_lags(feat.monthly_category_stats(facts(spark, rows))).collect()}
    assert lags[6].lag_1m_spend == D("10.00") and lags[6].lag_3m_spend == D("10.00")
    ml = feat.monthly_ml_features(feat.monthly_category_stats(facts(spark, rows)))
    assert ml.count() == 3


def test_empty_input_gives_empty_output(spark):
    empty = facts(spark, [])
    assert feat.monthly_ml_features(feat.monthly_category_stats(empty)).count() == 0
    assert feat.enrich_transactions(empty).count() == 0
