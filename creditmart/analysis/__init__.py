"""Reports on source tables, the loan portfolio, labels, and the feature and label stores."""
