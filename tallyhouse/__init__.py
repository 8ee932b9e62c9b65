"""Streaming and batch analytics for marketplace orders and payments, built on PySpark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``streaming`` stateful streaming queries, ``models`` scoring models, and
``plans`` the built-in jobs that combine them to process a directory of tables.
"""

__version__ = "0.1.0"
