"""tessera: epidemic time-series and sales-profitability analytics on Spark.

Every job is a function that takes a SparkSession and the folder holding the
input Parquet tables and returns a DataFrame; nothing runs until an action.
The sub-packages are:

- ``functions``: column expressions (text numbers, percentages, money).
- ``sources``: typed readers for the input tables and the shared derived inputs
  (de-duplicated case series, current orders, priced orders).
- ``operators``: reusable distributed building blocks (ranks and exact order
  statistics, versioned tables, key checks, change history, clustering).
- ``plans``: the analyses and table-upkeep jobs themselves.
- ``streaming``: Structured Streaming versions of the loads and running totals.
"""

__version__ = "0.1.0"
