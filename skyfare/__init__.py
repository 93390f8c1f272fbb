"""skyfare: a Spark-native batch engine for airfare data.

It stages raw fare CSV files with row-level lineage, validates them against
quality rules, quarantines failures with their reasons, gates runs whose input
is mostly bad, enriches valid rows into a fact table and maintains the fare
KPI tables.  Every step is a DataFrame operator built from Spark's own
functions, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
