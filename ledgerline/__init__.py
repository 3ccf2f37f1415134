"""ledgerline: sales-transaction analytics on Apache Spark.

Decodes JSON transaction messages from a topic, keeps the latest version of
each transaction, maintains sales totals by category, day and month, reshapes
records for document stores and dashboards, and writes results through
checkpointed, replay-safe sinks. Every transform is a DataFrame -> DataFrame
function that works the same on batch tables and streams wherever Spark allows.
"""

__version__ = "0.1.0"
