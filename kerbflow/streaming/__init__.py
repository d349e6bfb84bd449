"""Structured Streaming jobs that consume the sensor topic.

Each ``start_...`` function takes a stream of messages and returns the running query. With
``live=True`` the query runs until stopped; otherwise it processes the available data and
terminates. Restarting it on the same table resumes from its checkpoint.

The end-to-end queries take ``(spark, data_dir)``, process the topic recorded in that directory into
tables under ``out``, and return the resulting rows. ``out`` defaults to a new directory under the
cluster's checkpoint directory.
"""
