"""Video game sales: a layered warehouse from raw files to a yearly best-seller report."""
