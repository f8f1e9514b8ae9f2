"""Reading tables and text, writing day partitions and serving tables."""
