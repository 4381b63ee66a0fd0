"""Sources and sinks: table schemas, topics, the catalog, output tables and the shared work directory."""
