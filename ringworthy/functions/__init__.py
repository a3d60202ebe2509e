"""Column expressions for exact arithmetic, dates, literals and deterministic random sampling."""
