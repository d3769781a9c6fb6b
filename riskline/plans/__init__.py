"""plans of riskline."""
