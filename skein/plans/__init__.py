"""End-to-end jobs.  Each job takes a SparkSession and the folder holding the
input tables, and returns the job's result as a DataFrame.  Jobs that persist
tables or models take an optional output folder; by default they write under
the session's shared checkpoint folder."""
