"""The catalogue's jobs. Each job takes ``(spark, base_dir)`` - ``base_dir`` holds one Parquet
dataset per table - plus keyword parameters with the catalogue's usual defaults, and returns a
lazy DataFrame (load jobs write their tables first and return what was written)."""
