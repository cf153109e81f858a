"""DataFrame -> DataFrame operators.

Every operator is a plain function over DataFrames, built from Spark's own
relational operations so that Catalyst can prune columns, push filters into the
scan and plan partial (map-side) aggregation.  Compose them directly or with
``DataFrame.transform``.
"""
