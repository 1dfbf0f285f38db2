"""spendflow: Spark-native analysis of card and bank transactions across many accounts.

The package turns raw statement exports and bank alert e-mails into a cleaned,
categorised and deduplicated ledger, then derives budget and rolling features,
anomaly flags, monthly and billing-cycle reports, forecasts and backtests, and
month documents for retrieval and summaries.  Every operator is a function from
DataFrames to a DataFrame; nothing collects fact rows to the driver.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
