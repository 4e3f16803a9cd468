"""Column expressions: numbers, dates, raw-line parsing, report text and word rules."""
