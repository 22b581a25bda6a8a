"""Sources and sinks: declared-schema table reads, CSV loads, the raw delivery feed, publishing."""
