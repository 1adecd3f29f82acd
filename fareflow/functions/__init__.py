"""Column expressions: keys, money arithmetic, JSON payload access and text helpers."""
