"""Test helpers: small synthetic extracts, result comparisons, and row-by-row reference implementations of the rules."""
