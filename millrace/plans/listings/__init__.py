"""Second-hand listings: price reports and price suggestions."""
