"""Jobs and queries over a landing folder, each a function of (spark, base_dir)."""
