"""Column expressions: money, dates, merchant names, mail bodies and rounding."""
