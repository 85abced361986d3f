"""DataFrame-to-DataFrame operators. Each takes DataFrames (and column names or entities) and
returns a lazy DataFrame; none collects data to the driver."""
