"""Structured Streaming jobs that update tables incrementally from deliveries and exports.

Deliveries arrive at least once, ordered by ``received_at``. A correction is counted in addition to
the original event unless a job states otherwise. Results do not depend on batch sizes or restarts.
"""
