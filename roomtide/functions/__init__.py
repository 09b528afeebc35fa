"""Column expressions for time arithmetic, hour bitmasks, CSV parsing, seeded random values and confusion matrices."""
