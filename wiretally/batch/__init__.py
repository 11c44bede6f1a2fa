"""Batch jobs that maintain the cleaned flow table and the report tables.

The cleaned table supports three load strategies, and the reports work with any of them:
`reload` overwrites it in full, `append` adds each delivery of files, and `merge` upserts the latest
record of each flow. It is always partitioned by date, so monthly reports scan only their month.
"""

CLEANED_TABLE = "cleaned_data"
