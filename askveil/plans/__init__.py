"""Query plan helpers that keep partitions balanced when keys are skewed."""
