"""Incremental result updates as new rows arrive in batches or from a stream."""
