"""Column-level functions: calendar fields, integrand, p-values, strict text parsing."""
