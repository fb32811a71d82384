"""Column expressions shared by every job; all are Spark built-ins."""
