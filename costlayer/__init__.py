"""Layered ingest, validation and option costing on Spark.

Delivered delimited files become JSON envelopes (raw), typed and cleaned rows
(structured) and reported bad records (error); sales lines are then priced
against the option catalog to give a production cost and profit per line.
"""

__version__ = "0.1.0"
