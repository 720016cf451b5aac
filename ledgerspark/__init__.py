"""ledgerspark: bank-statement analytics on Spark.

Statement files are parsed into staged transactions, categorized by prioritized
pattern rules, turned into a star-schema mart with daily and monthly aggregates,
reported on, and used to forecast monthly spending per account and category.

Every operator is a function from DataFrames to a DataFrame; the ``plans``
package wires operators to the stored tables of one data folder, and the
``streaming`` package runs the ingestion and daily totals as Structured
Streaming queries.
"""

__all__ = ["session", "schemas"]
