"""halfstep: keyed sensor readings, gated and labelled by a configuration stream, on Spark.

The library turns two message logs -- sensor readings and sensor configuration
updates -- into per-sensor running averages labelled with the configuration in
force when each reading arrived, in batch or in Structured Streaming, and it
exposes the job's saved state as ordinary tables that can be snapshotted,
cleaned of retired sensors and used to restart the job.
"""

__all__ = ["schemas", "session"]


def _pickle_by_value() -> None:
    """Ship this package's functions to Python workers with the task itself.

    Executors then need no copy of the package on their path; only pyspark,
    pyarrow and pandas, which every PySpark worker has.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
