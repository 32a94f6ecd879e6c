"""Named jobs.  Each ``name(spark, root)`` reads a folder of table exports and
returns the job's result as a DataFrame; writer functions persist results."""
