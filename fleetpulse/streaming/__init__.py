"""Structured Streaming jobs: the engine, the points sink and the producer.

They reuse the batch operators on streaming DataFrames. Every job keeps its
state and input position in a checkpoint folder and writes each micro-batch
idempotently, so a stop and restart neither loses nor repeats a record.
"""
