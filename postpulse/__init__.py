"""postpulse: Spark-native processing of a stream of short community posts.

Messages carrying JSON posts are decoded, enriched with derived columns, appended to an
event table and counted per one-minute window and community under an event-time
watermark; batch reports read the stored tables.  Every transformation is a plain
DataFrame function, so the same code runs on batch and streaming frames.
"""

__version__ = "0.1.0"
