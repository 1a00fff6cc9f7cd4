"""Named jobs and reports.  Each public function takes ``(spark, base)`` —
the folder holding the tables — plus keyword parameters with defaults, and
returns a DataFrame."""
