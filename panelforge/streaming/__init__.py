"""Structured Streaming jobs over the bar change feed.

Each job reads the feed as a stream of delivery files. Progress (source offsets and committed
micro-batches) lives in the query's checkpoint folder, so a stopped job resumes where it left
off. Jobs that keep results per key add each micro-batch to a change log, made visible by one
atomic rename: a micro-batch replayed after a failure is found there and does nothing, so no
change is lost or applied twice.
"""
