"""functions of riskline."""
