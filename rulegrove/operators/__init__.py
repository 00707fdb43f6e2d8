"""DataFrame operators: preparation, mining, candidates, rules, incremental
state, summaries and sketches."""
