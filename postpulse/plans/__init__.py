"""Jobs: each reads the stored tables from a folder and returns a DataFrame.

A job takes ``(spark, tables)`` where ``tables`` is the folder holding the Parquet
tables ``post_messages``, ``post_events``, ``window_summary`` and ``summary_updates``.
Jobs that must leave a table behind write it below the session's checkpoint folder and
return what they wrote, read back.
"""
