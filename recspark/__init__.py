"""recspark: ratings analytics and movie recommendations as Spark DataFrame jobs.

The package turns raw `::`-delimited catalogue and rating logs, new users'
typed-in scores, saved factor models and plain-text lines into lazy
DataFrames.  Every operator is a function from DataFrames to DataFrames; the
caller owns the SparkSession and decides when to run an action.

Layout:
    functions/  column expressions (strict parsing, hashing, dot products, dates)
    sources/    readers that turn raw lines and tables into typed frames
    operators/  aggregations, joins, splits, top-k, factor models
    plans/      whole jobs over a folder of input tables
    streaming/  Structured Streaming versions of the ingest and counting jobs
"""

__version__ = "0.1.0"
