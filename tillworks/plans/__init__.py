"""Analytical models built on the silver layer: staging views, marts and current state per key."""
