"""Column expressions and Arrow UDFs: label encoding, tokens, stop words and feature hashing."""
