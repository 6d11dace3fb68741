"""PII detection and redaction, using only DataFrame functions.

High-recall generators propose overlapping spans (`candidates`). Spans in a strict, validated format
are always accepted. The rest are scored by boosted trees on format and context (`features`), then
classified by a threshold on the calibrated probability (`model`). The trees are compiled to SQL,
so a scan is a projection without a shuffle (`redaction`).
"""
