"""Named queries over a folder of tables, and the end-to-end file jobs."""
