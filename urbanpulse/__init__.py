"""Spark-native analytics for city traffic and sensor data.

The package reads nested sensor and vehicle documents, road networks, bus
feed snapshots and zipped KML layers; turns pings into road-link speeds;
flags abnormal speeds by mean and standard deviation or by median and
scaled MAD, in batch and with Structured Streaming; snaps positions to the
nearest road node; and publishes results to files, channels and bulk
endpoints.  Every job is a chain of DataFrame functions planned by Catalyst.

Layout:

* ``functions``  column expressions (parsing, projection, outlier tests)
* ``sources``    readers for tables, documents, XML networks, KMZ layers
* ``operators``  DataFrame -> DataFrame building blocks
* ``sinks``      writers and publishers that run on the executors
* ``plans``      end-to-end batch jobs over a folder of tables
* ``streaming``  Structured Streaming jobs
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]


def _ship_by_value() -> None:
    # Functions that run in Python workers (publishers, KML parsing, stream
    # state) are pickled with their code, so executors need no installed
    # copy of this package.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
