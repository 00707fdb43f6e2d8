"""Jobs over the survey, export-line, basket and stored-itemset tables.

Every job takes a ``SparkSession`` and the folder holding the tables and
returns a DataFrame; jobs that must also leave files behind (snapshots,
quarantine tables, text outputs) write them below the shared work folder.
"""
