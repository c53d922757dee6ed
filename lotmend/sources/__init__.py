"""Sources and sinks: input tables, text files and job output tables."""
