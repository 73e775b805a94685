"""Raw-table readers with declared schemas, stored tables and file sinks."""
