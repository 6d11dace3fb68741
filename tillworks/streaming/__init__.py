"""Structured Streaming jobs. Idempotent sinks turn at-least-once delivery into exactly-once output.

These jobs never drop late data, so watermarks cannot be used to bound the state store. Most keep
their state in partitioned tables instead, and each micro-batch reads only part of it.
"""
