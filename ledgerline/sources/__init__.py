"""Sources and sinks: keyed record logs, request logs and keyed tables."""
