"""streaming of riskline."""
