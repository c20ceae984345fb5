"""Named jobs.  Each public job takes (spark, folder) and returns a DataFrame;
most also have a DataFrame-level form taking the input tables."""
