"""Column expressions: text cleanup, source parsing, period labels."""
