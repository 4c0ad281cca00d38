"""loom: applied data-science operators and jobs on Spark DataFrames.

Every operator takes and returns Spark DataFrames and is expressed with the
DataFrame API, window functions, MLlib or Arrow-batched pandas functions, so
the work is partitioned and shuffled by Spark rather than by this package.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialize this package's functions by value into Python tasks.

    Pandas functions and UDFs defined here then run on executors that do not
    have the package installed, with no archive to distribute.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
