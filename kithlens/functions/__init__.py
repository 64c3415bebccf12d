"""Column expressions for delimited fields, dates and periods, and deterministic random values."""
