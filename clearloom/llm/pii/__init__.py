"""PII detection and redaction using fixed patterns and a gradient-boosted candidate classifier."""
