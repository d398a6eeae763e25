"""Column expressions shared by batch and streaming jobs. All are native Spark and ignore the session time zone."""
