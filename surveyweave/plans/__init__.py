"""Query plans: one function per report or job, taking (spark, data_dir)."""
