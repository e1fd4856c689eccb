"""Entry points for every table, report and job, each taking a Spark session and a dataset folder.

They read the dataset's input tables directly and do not require a warehouse. Those that write data accept an
optional `output` location; a second call with the same location resumes from the state left by the first. By
default they write to a new folder under `spark.checkpoint.dir`.
"""
