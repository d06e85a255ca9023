"""partsmith: Spark jobs that clean, reconcile and index supply-chain tables.

The package is a set of ``DataFrame -> DataFrame`` and ``Column -> Column``
functions:

* ``partsmith.functions``  column rules (text, numbers, dates, keys, addresses)
  and string similarity scores.
* ``partsmith.operators``  table operators: catalog cleaning, enrichment joins,
  fuzzy similarity joins, parent election and part hierarchies.
* ``partsmith.sources``    report-file listing and decoding (CSV and XLSX).
* ``partsmith.sinks``      report and table writers.
* ``partsmith.plans``      end-to-end jobs built from the operators.
* ``partsmith.streaming``  the incremental demand consolidation stream.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value so executors need no install."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
