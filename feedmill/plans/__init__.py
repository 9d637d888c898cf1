"""Jobs and reports, each a function of (spark, tables_dir) over landed tables."""
