"""Sources and sinks: declared schemas, the star loader, CSV extracts, table writers."""
