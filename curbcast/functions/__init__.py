"""Column expressions for timestamp arithmetic, weather binning, strict parsing, aggregates and labels."""
