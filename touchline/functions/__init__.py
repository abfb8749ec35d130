"""Column expressions for exact arithmetic, display formatting and UTC dates and times."""
