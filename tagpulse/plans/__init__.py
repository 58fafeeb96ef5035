"""Named jobs: ``job(spark, folder) -> DataFrame`` over the tables stored in a folder.

Jobs that must also persist something (a quarantine, a topic log, a keyed
table, a history store) write it under a fresh folder of the shared
checkpoint directory and return the table they wrote.
"""
