"""Spark-native inventory and distribution analytics.

Replenishment plans, pick lists, delivery matrices, stock summaries and
master-data audits over a distributor's ledger, order and route tables, all
as DataFrame operators that Spark partitions, shuffles and optimises.
"""

__version__ = "0.1.0"
