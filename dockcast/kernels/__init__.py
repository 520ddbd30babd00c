"""Numerical kernels for the two fixed network architectures, which Spark MLlib does not provide.

A kernel only processes one bounded shard within a task. Splitting, scaling, fold assignment, sharding, averaging,
scoring and model selection all run as Spark jobs in ``dockcast.operators``.
"""
