"""Column expressions: message parsing, fingerprints, times and token rules."""
