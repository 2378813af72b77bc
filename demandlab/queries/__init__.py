"""Predefined reports. Each is a function that takes a Spark session and a data directory.

The data directory contains the tables ``trips``, ``trip_feed``, ``loose_trips``, ``forecast_log``,
``studies`` and ``study_zones`` as ``<name>.parquet``, each a file or a directory. Reports write any
intermediate output to a new directory under ``spark.checkpoint.dir``.

Reports that can be expressed in plain SQL have a DuckDB reference query defined as a constant next
to them. The tests check that the two return the same result.
"""
