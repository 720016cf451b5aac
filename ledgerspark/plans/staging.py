"""Staging-layer queries."""

from __future__ import annotations

from ledgerspark.operators import staging as op
from ledgerspark.plans.common import facts, staged
from ledgerspark.sources.tables import read_table
from ledgerspark.plans.sqltext import money


def unprocessed_rows(spark, data_dir, load_id: str | None = None):
    return op.unprocessed_rows(staged(spark, data_dir), facts(spark, data_dir), load_id)


def processed_flags(spark, data_dir):
    return op.processed_flags(staged(spark, data_dir), facts(spark, data_dir))


def staging_summary(spark, data_dir):
    return op.staging_summary(read_table(spark, data_dir, "load_log"), staged(spark, data_dir),
                              facts(spark, data_dir))


def dedupe_overlapping_statements(spark, data_dir):
    return op.dedupe_overlapping_statements(staged(spark, data_dir))


def balance_mismatches(spark, data_dir):
    return op.balance_mismatches(staged(spark, data_dir))


def extract_merchants(spark, data_dir):
    return op.extract_merchants(staged(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

UNPROCESSED_ROWS_SQL = """
SELECT raw_id, load_id, account_id, transaction_date, amount, raw_description FROM staged_rows
WHERE raw_id NOT IN (SELECT raw_id FROM mart_facts)
"""

PROCESSED_FLAGS_SQL = """
SELECT raw_id, CASE WHEN raw_id IN (SELECT raw_id FROM mart_facts) THEN 1 ELSE 0 END AS is_processed FROM staged_rows
"""

STAGING_SUMMARY_SQL = f"""
WITH g AS (SELECT s.load_id, count(*) AS n, count(f.raw_id) AS p, min(s.transaction_date) AS lo, max(s.transaction_date) AS hi,
                  sum(CASE WHEN s.amount < 0 THEN s.amount END) AS deb, sum(CASE WHEN s.amount > 0 THEN s.amount END) AS cred
           FROM staged_rows s LEFT JOIN (SELECT raw_id FROM mart_facts) f ON s.raw_id = f.raw_id GROUP BY 1)
SELECT l.load_id, l.file_name, l.status, l.loaded_at, coalesce(g.n, 0) AS staged_count, coalesce(g.p, 0) AS processed_count,
       g.lo AS first_date, g.hi AS last_date, {money("coalesce(g.deb, 0)")} AS total_debits,
       {money("coalesce(g.cred, 0)")} AS total_credits
FROM load_log l LEFT JOIN g ON l.load_id = g.load_id
"""

DEDUPE_OVERLAPPING_STATEMENTS_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY load_id, account_id, transaction_date, amount, balance, raw_description
                                        ORDER BY line_no, raw_id) AS occ FROM staged_rows),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id, transaction_date, amount, balance, raw_description, occ
                                   ORDER BY raw_id) AS k FROM o)
SELECT raw_id, account_id, load_id, transaction_date, amount, balance FROM r WHERE k = 1
"""

BALANCE_MISMATCHES_SQL = """
WITH l AS (SELECT *, lag(balance) OVER (PARTITION BY account_id ORDER BY transaction_date, raw_id) AS pb,
                  row_number() OVER (PARTITION BY account_id ORDER BY transaction_date, raw_id) AS rn FROM staged_rows)
SELECT raw_id, account_id, transaction_date, amount, CAST(balance - pb AS DECIMAL(13,2)) AS expected_change
FROM l WHERE rn > 1 AND amount IS NOT NULL AND balance IS NOT NULL AND pb IS NOT NULL AND amount <> balance - pb
"""

EXTRACT_MERCHANTS_SQL = r"""
WITH c AS (SELECT raw_id, raw_description AS d,
                  (contains(raw_description, 'PŁATNOŚĆ KARTĄ') OR contains(raw_description, 'DOP. VISA')) AS is_card,
                  contains(lower(raw_description), 'zakup blik') AS is_blik FROM staged_rows),
x AS (SELECT raw_id, is_card, is_blik,
             regexp_replace(regexp_extract(d, '(?s)(?:PŁATNOŚĆ KARTĄ|DOP\. VISA).*?[0-9]+\.[0-9]{2} [A-Z]{3} (.*)$', 1),
                            '^[\s\x{85}\pZ]+|[\s\x{85}\pZ]+$', '', 'g') AS rest,
             regexp_replace(regexp_extract(d, '(?is)zakup blik(.*?)(?: ref:|$)', 1),
                            '^[\s\x{85}\pZ]+|[\s\x{85}\pZ]+$', '', 'g') AS blik FROM c),
w AS (SELECT *, CASE WHEN rest = '' THEN [] ELSE regexp_split_to_array(rest, '[\s\x{85}\pZ]+') END AS words FROM x)
SELECT raw_id,
       nullif(CASE WHEN is_card THEN CASE WHEN len(words) = 0 THEN NULL WHEN len(words) = 1 THEN words[1]
                                          ELSE array_to_string(words[1:len(words) - 1], ' ') END
                   WHEN is_blik THEN blik END, '') AS merchant,
       nullif(CASE WHEN is_card AND len(words) >= 2 THEN words[len(words)] END, '') AS city
FROM w
"""
