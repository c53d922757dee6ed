"""Reconciliation and repair of procurement records on Spark.

A marketplace reports the result of each lot to a budget office and logs the exchange. This
package finds the lots on which the two disagree, repairs and resends their messages, maintains
the product feature catalogue and compares lists of keys.
"""

__version__ = "0.1.0"
