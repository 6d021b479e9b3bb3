"""rillflow: event and message-stream analytics on Spark SQL and Structured Streaming.

The package is a library of plain DataFrame functions (DataFrame in, DataFrame out) that
work on stored tables and, where it makes sense, on live streams:

- ``sources``: table loading, broker-message decoding and quarantine, stream sources.
- ``functions``: column expressions (text, numbers, time) shared by the operators.
- ``operators``: the relational and ordered operators (running aggregates, windows,
  joins, rankings, dwell time, timers, patterns, changelogs, user functions).
- ``streaming``: sinks with exactly-once delivery, stateful processors, pipelines.
- ``plans``: ready-made jobs that bind the operators to the message-stream tables.
"""

__all__ = ["session"]

# Python functions that run inside tasks (pandas UDFs, mapInPandas, applyInPandas) are
# shipped with the task by value, so executors need no installed copy of this package.
try:
    import sys as _sys

    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, ValueError):
    pass
