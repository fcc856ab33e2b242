"""Named jobs: each reads the raw extracts from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; jobs that also write reports or
snapshots accept an output folder and default to a fresh folder under the
session's shared checkpoint folder.
"""
