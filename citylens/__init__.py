"""citylens: relational, traffic, road-graph and location analytics on Spark DataFrames.

Every job is a plain function that takes a SparkSession and the folder that holds the
input tables, builds one declarative DataFrame plan and returns it.  Jobs that persist
tables write them beneath the session's shared checkpoint folder (see
:mod:`citylens.workspace`).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
