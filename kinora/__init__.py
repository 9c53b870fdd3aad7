"""kinora: a Spark-native warehouse builder for a retail and film-review business.

The library turns four raw feeds (purchase upload lines, the stored purchase
table, film reviews and XML review-view logs) into a star schema of four
dimensions and one fact table, plus the reports, audits, estimates and
streaming jobs that run over the same data.  Everything is expressed with
the DataFrame API so Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"
