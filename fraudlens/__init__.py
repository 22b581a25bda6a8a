"""fraudlens: transaction-fraud analytics for a banking star schema, written as Spark jobs.

The package loads a six-table warehouse (one transaction fact and five dimensions),
and computes baseline KPIs, velocity checks, outliers, behaviour shifts, merchant,
channel and country risk, a customer scorecard, account actions and an executive
summary with exact decimal arithmetic and built-in Spark expressions.
"""

from fraudlens.warehouse import Warehouse, open_warehouse

__all__ = ["Warehouse", "open_warehouse"]
