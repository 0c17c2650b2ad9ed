"""Data sources and sinks: landed files, tables, message topics and dashboards."""
