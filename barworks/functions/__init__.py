"""Column expressions: rounding, safe division, weeks and the trading calendar."""
