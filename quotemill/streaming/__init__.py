"""Structured Streaming jobs that read from a poll landing directory.

Each job has a ``run_*`` function that takes a ``PollFolder``, an output directory and a
``Schedule``. It checkpoints under the output directory and can be stopped and restarted at any
time. A companion ``(spark, data_dir)`` entry point runs the job on the ``poll_files`` table.
"""
