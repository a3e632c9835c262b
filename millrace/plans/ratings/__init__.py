"""Movie ratings: user and movie reports, and recommendations."""
