"""Structured Streaming jobs: relay, append, monitor, deduplicate, audit and replica sync.

Every job reads a streaming DataFrame (Kafka, or files arriving in a folder), runs in
micro-batches with a checkpoint, and writes through an exactly-once file sink or an
idempotent ``foreachBatch`` keyed by the batch id, so a restart neither skips nor repeats.
"""
