"""Structured Streaming jobs.

Each job reads tables as file streams and stores its result and checkpoint under ``output``. By
default it processes all available data, stops, and returns the stored result. Rerunning with the
same ``output`` resumes from the checkpoint and processes only new files. Set ``every`` to a trigger
interval to keep the job running.

Late data is always accepted, so there are no watermarks. Unbounded state is stored in Parquet
tables in the shared directory, and each micro-batch looks up only the keys it affects.
"""
