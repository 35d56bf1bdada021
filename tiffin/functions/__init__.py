"""Column expressions for exact monetary arithmetic, timezone-naive timestamps, tariff bands and loosely typed JSON."""
