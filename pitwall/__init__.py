"""pitwall: motor-racing results analytics on Spark.

Flattens nested results-feed documents into landed tables, types them into a
partitioned lake, models them as a star schema, checks their quality, and
builds season standings and pit-stop reports, all as DataFrame functions.
"""

__version__ = "0.1.0"
