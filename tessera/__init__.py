"""tessera: batch and streaming analytics jobs written as plain Spark DataFrame plans.

The package is a set of ``DataFrame -> DataFrame`` and ``Column -> Column``
functions plus end-to-end jobs over ratings, people, staff, weather, purchases,
book text, social posts and web access logs.  Every job is declared with the
DataFrame or SQL API so that Catalyst prunes columns, pushes filters into the
Parquet scan and plans partial aggregation; Python runs inside tasks only where
a caller supplies their own function.

Sub-packages:

* ``sources``   - table loaders, text and CSV readers, pandas exchange.
* ``functions`` - column expressions: tokenizers, regexes, units, rounding.
* ``operators`` - reusable relational steps (ordinals, top-k, describe,
  splits, tables that grow by batches, user functions).
* ``plans``     - the jobs, one module per data family, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming versions of the running reports.
"""

__all__ = ["session"]


def _send_functions_by_value() -> None:
    """Ship this package's functions to Python workers by value.

    Pandas UDFs, ``mapInPandas`` and ``applyInPandas`` pickle the functions
    they run; by default a function of an importable package is pickled as a
    reference that the executor must import.  Registering the package makes
    its functions travel with the job, so executors need not have it
    installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_send_functions_by_value()
