"""DataFrame-to-DataFrame analytics.

A parameter named ``events`` is a cleaned event log, produced by ``cleaning.stage_events`` or read
from the ``fact_events`` table. A parameter named ``raw`` is the log before cleaning. Event
ids are unique in both.

Most operators are lazy and only build a query plan. Those that reuse an intermediate aggregate
materialise it eagerly in the session's checkpoint directory.
"""
