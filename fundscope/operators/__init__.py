"""DataFrame transformations shared by the jobs, marts and reports."""
