"""Reading tables, JDBC sources and sinks, and warehouse publication."""
