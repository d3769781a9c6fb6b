"""sources of riskline."""
