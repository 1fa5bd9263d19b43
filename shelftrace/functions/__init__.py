"""Column expressions for timestamps, prices and packed series."""
