"""DataFrame operators: ingest, ledger, features, anomalies, merges, reports, series,
forecasts, chunks, summaries and retrieval."""
