"""Column expressions: week numbering, SQL literal rendering and whole-row helpers."""
