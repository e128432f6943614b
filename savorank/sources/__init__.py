"""Sources and sinks: declared dump schemas, readers, committed table sets, saved models."""
