"""Column expressions: code canonicalisation, date parts and safe arithmetic."""
