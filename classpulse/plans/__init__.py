"""Report and load jobs: each public function takes ``(spark, root, ...)``
where ``root`` is the folder holding the tables, and returns a DataFrame."""
