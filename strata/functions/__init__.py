"""Column expressions: typing rules, keyed tokens, JSON payloads, text analysis."""
