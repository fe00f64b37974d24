"""The analyses and table-upkeep jobs.

Each public function takes a SparkSession and the folder holding the input
tables (plus optional parameters) and returns a DataFrame.
"""
