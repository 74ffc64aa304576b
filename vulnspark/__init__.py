"""vulnspark: a Spark-native catalog of public software-vulnerability records.

The package turns landed CVE JSON records into one typed row per published
record, marks records found in the known-exploited (KEV) catalog, keeps the
table current from the upstream change feed, exports reproducible CSV shards
and answers the triage questions analysts ask of the table.

Every job is a chain of DataFrame transformations built from Spark's own
expressions, so Catalyst plans the work and executors share it.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
