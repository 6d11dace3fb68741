"""Read-only reports for pipeline operators and business users."""
