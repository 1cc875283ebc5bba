"""voltframe: load forecasting and time-series analytics for fleets of meters on Spark.

Every operator is a DataFrame -> DataFrame function keyed by a series column
(``meter_id`` by default), so one call covers every meter at once.  The
``plans`` package wires operators into the jobs a data team runs, reading the
raw tables from a folder given as an argument.
"""

__version__ = "0.1.0"
