"""Sources and sinks: input tables, files, HTTP, message topics and output tables."""
