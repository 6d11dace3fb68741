"""Sinks for silver, quarantine, mart and audit tables."""
