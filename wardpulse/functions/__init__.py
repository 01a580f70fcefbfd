"""Column expressions for timestamps, strings, coordinates, decision rules and the API payload."""
