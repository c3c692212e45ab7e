"""Data-quality reports on the records a load would drop, merge or overwrite, and on anomalies in stored rows."""
