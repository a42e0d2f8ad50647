"""Source tables, the stored-table layout and file-system helpers."""
