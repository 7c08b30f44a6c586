"""Sources and sinks: feed readers, layer tables on files, and JDBC tables."""
