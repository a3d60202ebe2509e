"""Data sources and sinks: input extracts, output tables and the call sheet export."""
