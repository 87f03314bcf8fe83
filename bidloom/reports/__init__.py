"""Read-only analyses of exchanges, traders, latency, data quality and orders."""
