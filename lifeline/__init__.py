"""lifeline: biographical extraction, indexing, name search and "could they have met" on Spark.

The library is a set of DataFrame-in, DataFrame-out operators plus whole jobs that
read and write tables.  The caller owns the SparkSession.
"""
