"""Column expressions: keyed random draws and text formatting."""
