"""Column expressions for cleaning text, numbers and times. Bad input gives null, never an error."""
