"""Sources and sinks: typed table loads, the request log, JSON export, appends."""
