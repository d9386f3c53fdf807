"""Turn flat relational feeds into nested, keyed change events with Spark.

The library is a set of small DataFrame operators (``operators``), column
builders (``functions``), readers and writers (``sources``, ``sinks``), composed
jobs over a folder of tables (``plans``) and a streaming form of the event job
(``streaming``). Every operator builds a lazy Spark plan; only sinks run actions.
"""

__version__ = "0.1.0"
