"""Column expressions: typed parsing, UTC calendar arithmetic, geometry and user-defined rules."""
