"""End-to-end jobs over a folder of study tables: the named queries and the studies that write outputs."""
