"""Sources and sinks: input tables, landed workbooks and table storage."""
