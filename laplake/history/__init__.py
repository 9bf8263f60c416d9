"""Race-history exports: profiling, quality rules, typed tables and audits."""
