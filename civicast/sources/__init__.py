"""Reading the raw tables and writing tables, views and run logs."""
