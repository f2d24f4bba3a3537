"""Spark-native market and content analytics.

Daily prices, company news, macro series and blog feeds are cleaned and loaded
incrementally into keyed tables; calendar-aligned time-series features, rate
regimes and trading signals are derived from them; HTML posts become relational
tables, training datasets, chunks and vectors; models are trained and scored on
the results.  Every job is a DataFrame / Spark SQL / MLlib / Structured
Streaming plan that runs over many series and documents at once.
"""

__version__ = "0.1.0"
