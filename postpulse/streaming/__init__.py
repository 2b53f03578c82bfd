"""Structured Streaming jobs over a topic of post messages.

Every job writes through ``foreachBatch`` into a store that gives each micro-batch its
own folder, so with a checkpoint a restarted or replayed batch never adds rows twice.
"""
