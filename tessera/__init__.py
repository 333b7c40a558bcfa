"""tessera: turn flat insurance-customer CSV records into a published star schema on Spark.

The library ingests landed CSV files (batch or streaming), profiles their quality, stages
them with consecutive surrogate keys, derives five dimensions and one fact, upserts them into
a production layer and exports that layer as gzip CSV.  Every step is a DataFrame / Spark SQL
/ Structured Streaming job; nothing is gathered on the driver.
"""

__all__ = ["schemas"]
