"""Jobs over a folder of stored tables.

Each job takes a session and the folder holding the catalog's tables and
returns a DataFrame; jobs that write output put it under the shared folder
named by ``spark.checkpoint.dir`` unless told otherwise.
"""
