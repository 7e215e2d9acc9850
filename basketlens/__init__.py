"""basketlens: customer analytics on Spark.

Turns retail invoice lines into cleaned transactions, sales and cohort
reports, RFM segments, lifetime value estimates, churn features, churn
models with their evaluation, and one customer table with a retention
priority and a next action.  Every operator takes and returns Spark
DataFrames; the heavy work is expressed with the DataFrame API and MLlib so
that Catalyst plans it and the cluster runs it.

Layout:

- ``basketlens.sources``   readers of the input tables, CSV extracts, sinks
- ``basketlens.functions`` column expressions shared by the operators
- ``basketlens.operators`` DataFrame -> DataFrame operators
- ``basketlens.plans``     whole jobs: read a folder of tables, run, write
- ``basketlens.streaming`` Structured Streaming jobs over the till feed
"""

__version__ = "0.1.0"
