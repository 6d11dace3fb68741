"""Models that predict late deliveries, returns and demand from silver tables."""
