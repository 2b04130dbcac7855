"""Readers and writers: validated Parquet scans, the code-list parser, delimited
text, and the JDBC sink."""
