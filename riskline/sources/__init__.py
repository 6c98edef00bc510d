"""Sources and sinks: topic messages, tables, the model registry."""
