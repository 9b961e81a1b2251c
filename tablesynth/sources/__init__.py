"""Sources and sinks: line, delimited and CSV files, and the shared output folder."""
