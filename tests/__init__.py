"""Library test suite, with shared synthetic tables and brute-force reference implementations."""
