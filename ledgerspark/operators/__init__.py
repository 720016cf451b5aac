"""DataFrame-to-DataFrame operators: categorization, features, mart, reports,
staging, statements and forecasting."""
