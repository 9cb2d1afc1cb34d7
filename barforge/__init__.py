"""barforge: Spark-native jobs for exchange candle (OHLCV) data.

The package turns raw kline dumps and candle CSV exports into clean bar tables,
cuts series at structural breaks, computes indicators and reversal labels,
builds training windows, rebuilds forecast candles from scaled model draws,
and evaluates classifier signals.  Every job is a DataFrame plan: Spark
partitions and shuffles the work, so one very long series never has to fit in
a single task.

Layout:

* ``sources``    readers for the raw tables (kline records, candle CSV lines,
                 request logs) and the partitioned bar sink.
* ``functions``  column-level helpers (number and time parsing, calendar
                 fields, rounding and text formats).
* ``operators``  DataFrame -> DataFrame building blocks (series numbering,
                 exponential averages, flags, labels, windows, scaling,
                 ensembles, metrics, tokens).
* ``plans``      whole jobs that read a data folder and return one table each.
* ``streaming``  Structured Streaming versions of the ingest jobs.
"""

import sys

from pyspark import cloudpickle

from barforge.session import build_session, ensure_utc

# Functions of this package that run in tasks travel with their code, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "ensure_utc"]
