"""Column expressions, and array conversions shared by Arrow batch functions."""
