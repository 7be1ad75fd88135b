"""tickline: daily equity bar cleaning, storage, features, reports and per-ticker models on Spark.

Every operator is a function from DataFrame(s) to a DataFrame. Series work is keyed by
``(ticker, date)`` and partitioned by ticker, so all tickers are processed in one job.
"""

__version__ = "0.1.0"
