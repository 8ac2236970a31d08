"""marigold: retail order, customer, product and price data on Spark.

Raw landed records become cleaned silver tables, modelled gold tables and
tested marts, using only Spark SQL, Structured Streaming and Parquet.
"""

__version__ = "0.1.0"
