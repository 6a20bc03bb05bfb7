"""Column expressions: tokenizers, rounding and report formatting."""
