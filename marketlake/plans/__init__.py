"""Jobs: each reads the landed tables under a folder, runs one flow on Spark
and returns its result as a DataFrame.  Jobs that land a mart or export write
it first and return the written data read back."""
