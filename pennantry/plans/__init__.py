"""Batch queries and jobs, organized by topic.

Each takes a Spark session and a source (a directory, a ``Database`` or a ``Season``) and returns a
DataFrame covering all leagues. Jobs that write data also take an ``output`` directory.
"""
