"""Jobs over the trade tables: each ``name(spark, root)`` reads the tables under ``root``."""
