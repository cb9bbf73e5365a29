"""Predefined queries over a folder of input tables (see :mod:`hazemill.sources.datasets`).

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that run a job do so
in a scratch warehouse and return the job's stored output. For queries with exact results, ``sql/``
holds DuckDB SQL reference implementations that the tests compare against.
"""

import datetime as dt

from hazemill.functions.clock import Period

# Default date parameters for the queries.
REPORTING_PERIOD = Period(dt.date(2025, 11, 1), 30)
DELIVERY_PERIOD = Period(dt.date(2025, 11, 29), 4)
HOLD_OUT_START = dt.date(2025, 11, 24)
# A manual run, that morning's scheduled run, and a run after all deliveries.
TRIGGER_TIMES = (
    dt.datetime(2025, 12, 1, 3),
    dt.datetime(2025, 12, 1, 6),
    dt.datetime.max,
)
