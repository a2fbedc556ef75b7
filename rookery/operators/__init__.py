"""DataFrame-in, DataFrame-out operators: enrichment, star schema, audits,
dataset preparation, history windows, metrics and the boosted-tree model."""
