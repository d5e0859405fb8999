"""Jobs and reports: each is a function of input DataFrames, plus a (spark, base_dir) entry."""
