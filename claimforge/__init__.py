"""claimforge: healthcare-claims processing and analytics on Spark.

The package reads claims, line items, events, metrics, audit rows and
reference tables as DataFrames and expresses every job — validation,
RVU pricing, scoring, upserts, reports, alerts, privacy projections and
streaming counters — with the DataFrame/SQL API so that Catalyst plans it
and the work spreads over the cluster.

Layout:
  sources/    declared schemas, table readers, writers, submission parsing
  functions/  column-level helpers (codes, dates, names, money)
  operators/  reusable DataFrame -> DataFrame building blocks
  plans/      the named jobs and reports, each a function of (spark, base_dir)
  streaming/  Structured Streaming versions of the event and intake jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # The few pandas-backed steps (ordered per-key state) run Python on the
    # executors.  Pickling this package's functions by value lets executors
    # run them without the package being installed there.
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
