"""Column expressions: calendar, degree days, safe statistics."""
