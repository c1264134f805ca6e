"""marketframe: a Spark-native financial data lake.

Transactions are refined through bronze, silver and gold Parquet tables with
versioned history and table upkeep; market ticks become bars, indicators,
backtests, portfolio and risk metrics and alerts. Everything is expressed with
Spark's DataFrame, SQL, Structured Streaming and MLlib APIs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so grouped pandas steps run on
    executors that do not have the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
