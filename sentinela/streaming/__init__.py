"""Structured Streaming versions of stage 1, the regional counts, weather
observations and stage 2, with checkpoints under ``spark.checkpoint.dir``."""
