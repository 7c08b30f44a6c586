"""solelake: a Spark-native Bronze/Silver/Gold pipeline for shoe-order sales data.

Raw CSV feed rows are loaded as text (Bronze), checked against ordered quality
rules with rejected rows kept in a dead-letter table, turned into typed rows
with exact decimal prices and calendar columns (Silver), and summarised into
five KPI tables (Gold). Every step is a ``DataFrame -> DataFrame`` function
that composes with ``DataFrame.transform`` and runs entirely on Spark.
"""

__version__ = "0.1.0"
