"""Jobs: compositions of operators over the landed tables, one function per job.

Each job takes a SparkSession and the folder holding the landed tables and
returns its result DataFrame; jobs that publish tables also take an output folder.
"""
