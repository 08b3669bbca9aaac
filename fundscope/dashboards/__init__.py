"""Data layer for the technology signal and funding landscape dashboards.

Each panel is a DataFrame built from a mart and a filter selection. Filters are pushed down to the
mart scan, and only the panel's result rows leave the cluster.
"""
