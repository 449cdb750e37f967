"""Entry points for every job and report. Each takes ``(spark, data_dir)`` and returns a single DataFrame.

Use them to run a job without modifying the input dataset: all writes go to a working copy in the shared scratch
directory. ``reelworks.queries.dataset`` describes the data directory layout, and the ``sql`` directory contains plain
SQL equivalents of most queries.
"""
