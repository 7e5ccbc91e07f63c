"""Structured Streaming jobs.

Each job takes `(spark, inputs, settings)`. By default it processes all available records in the
topics and returns its output table. Rerunning it with the same settings resumes from the checkpoint.
Results do not depend on restarts or micro-batch boundaries.
"""

from tallyloom.streaming.runner import StreamSettings

__all__ = ["StreamSettings"]
