"""DataFrame-in, DataFrame-out operators: catalogs, diffs, merges, calendars, dumps and checks."""
