"""Jobs that write to tables. Each is idempotent and safe to rerun after an interruption."""
