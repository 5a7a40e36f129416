"""Trade-document analytics on Spark.

Repair, reconcile and report on export-trade documents (quotations, purchase
orders, invoices, packing lists, collections, approvals and the mail outbox)
with Spark DataFrame jobs. Every job is a plain function over DataFrames;
the ``plans`` modules wire them to tables on disk.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
