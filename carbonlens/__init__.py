"""carbonlens: carbon-credit market analytics on Spark.

The library cleans a registry of carbon projects and a log of credit
transactions, prices the transactions, joins them, and answers market
questions (by year, project type, month and country), segments projects,
fits and applies a price model and estimates emissions from activity logs.
Every operator takes and returns Spark DataFrames so that the work runs on
the cluster; only model coefficients and a few scalars reach the driver.
"""

__version__ = "0.1.0"
