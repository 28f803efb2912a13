"""Structured Streaming jobs: CSV deliveries into the stage, and stage rows
into the fact, each micro-batch written through the warehouse so that a
restart from the checkpoint neither loses nor repeats rows."""
