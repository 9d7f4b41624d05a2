"""Reports on headcount, attrition, recruiting and engagement. Most take a `Mart`."""
