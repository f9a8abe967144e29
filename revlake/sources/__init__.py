"""Sources and sinks: table scans, JDBC, text exports, lake writes."""
