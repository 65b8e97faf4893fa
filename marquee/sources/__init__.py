"""Sources and sinks: CSV exports, the stored table and report files."""
