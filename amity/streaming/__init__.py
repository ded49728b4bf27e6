"""Structured Streaming jobs: incremental, restartable versions of the batch jobs.

Every query keeps its progress and state in a checkpoint folder under the
cluster's ``spark.checkpoint.dir``, so a restarted query resumes where the
last committed micro-batch ended.  Sinks are exactly-once: the file sink
commits through its own log, and keyed tables are written one partition
per micro-batch id, which a replayed batch overwrites rather than repeats.
"""
