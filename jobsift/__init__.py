"""jobsift: job postings, saved searches and alerts as Spark jobs.

Subpackages: `sources` (stored tables, landed feed pages, geocoder responses),
`functions` (rule tables and column expressions), `operators` (DataFrame ->
DataFrame operators), `plans` (runnable jobs and the ingest cycle) and
`streaming` (the continuous alert stream).
"""
