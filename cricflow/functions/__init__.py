"""Column expressions: arithmetic, cricket rules and text handling."""
