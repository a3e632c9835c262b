"""Vector and point data: row-level features, nearest-neighbour graphs and clustering method comparisons."""
