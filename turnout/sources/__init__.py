"""Sources and sinks for logs, document stores, tables and models."""
