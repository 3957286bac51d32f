"""DataFrame-to-DataFrame operators: cleaning, profiling, keys, the star schema and checks."""
