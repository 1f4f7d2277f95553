"""Sources and sinks: landed tables, request tables, fetch stage, storage."""
