"""Sources: the Parquet star, raw CSV deliveries and headerless CSV folders."""
