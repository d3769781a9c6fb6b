"""operators of riskline."""
