"""Table, database and warehouse readers and writers."""
