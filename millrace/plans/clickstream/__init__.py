"""Monthly clickstream dumps: warehouse loads, totals per link, and next-month traffic for the top links."""
