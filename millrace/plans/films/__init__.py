"""Film pipelines that parse saved search result pages and compute yearly statistics."""
