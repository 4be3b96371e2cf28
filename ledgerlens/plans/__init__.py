"""End-to-end jobs.  Each takes ``(spark, root)`` — ``root`` is the folder
holding the archive tables — plus an optional output folder, and returns the
result as a DataFrame (lazy unless the job must run actions, such as PageRank's
rounds or a distributed ranking)."""
