"""The batch jobs.

Every job takes a session and a ``source`` and returns a DataFrame. The source is a data folder
of Parquet tables; a job that reads one network only also takes that network's table or text
files directly. Jobs that write take an ``output`` folder, in which a rerun replaces the job's
own tables and nothing else; without one they write to scratch space.
"""
