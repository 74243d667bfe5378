"""Column-level building blocks: number reading and shape formulas."""
