"""A workforce-analytics warehouse on PySpark: headcount, attrition, recruiting and engagement."""
