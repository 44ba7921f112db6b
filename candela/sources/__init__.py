"""Sources and sinks: landed tables, landed CSV lines, the wide download and the published store."""
