"""tripstar: a Spark-native star-schema warehouse for taxi trip records.

The package loads raw trip CSV lines into a typed staging table, builds a
minute-grain calendar and the zone, payment, vendor and rate dimensions, loads
the trip fact with two rule sets (strict and lenient) while recording every
rejected row, checks data quality and integrity, and reports on demand,
vendors, routes and payments.

Everything is expressed with DataFrames so that Catalyst plans it and the
work runs on executors; no trip row passes through Python.
"""

__version__ = "0.1.0"
