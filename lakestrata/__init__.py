"""Layered (bronze, silver, gold) lakehouse jobs on Spark.

The package turns landed search-feed pages into flat post and user tables
and daily engagement, turns raw trades into hourly and daily price bars,
turns provider weather rows into weekly snapshots, and manages the results
as path or catalog tables.  Every job is a plain ``DataFrame -> DataFrame``
function with I/O kept at the edges, so Catalyst sees whole plans and can
prune, push down and pipeline them.

Sub-packages:

* ``sources``   readers for landed pages, raw objects, CSV folders, tables
* ``sinks``     writers: overwrite, single file, partition replace, catalog
* ``functions`` column expressions shared by several jobs (dates, text)
* ``operators`` relational building blocks (flattening, latest versions,
                cursor chains, bars, weather versions, sketches, graphs)
* ``plans``     end-to-end jobs and reports with their command-line entries
* ``streaming`` incremental versions of the batch jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
