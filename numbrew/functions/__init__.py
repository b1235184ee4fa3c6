"""Column-level building blocks: parsing, exact arithmetic, primality, hashing."""
