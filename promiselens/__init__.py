"""promiselens: delivery-promise analytics on Apache Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from native
Catalyst expressions, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
