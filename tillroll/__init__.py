"""tillroll: retail invoice analytics on Spark.

Cleans invoice lines, computes recency / frequency / monetary (RFM) facts per
customer, scores and labels customers (value tier, churn), and produces the
revenue, order, product and market tables behind a sales dashboard. Every
operator is a ``DataFrame -> DataFrame`` transformation that stays lazy, so
Catalyst plans the whole job; the ``plans`` package wires operators into the
jobs and reports that read a folder of tables.
"""

__version__ = "0.1.0"
