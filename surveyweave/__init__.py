"""Spark-native analytics for multi-wave household surveys.

The package turns raw questionnaire sections (cover record, person roster,
labour, enterprise, housing, shocks) into one household table per wave,
cleans and enriches it, and runs profiling, statistical tests, quintile
models, regional rankings and clustering on top of it.  Every operator is a
DataFrame -> DataFrame function built from Spark SQL expressions, joins,
aggregates and windows, so Catalyst and adaptive execution plan the work.
"""

__all__ = ["session"]


def _pickle_by_value() -> None:
    """Serialise this package's functions by value, so Python workers need no installed copy."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
