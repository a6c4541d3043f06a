"""Named jobs: each takes (spark, folder) and returns the job's DataFrame.

``folder`` holds one Parquet table per name (fx_quotes.parquet, ...).
"""
