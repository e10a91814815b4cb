"""Structured Streaming jobs: landed CSV files and live artist searches.

Both read their input folder as a file stream, write each micro-batch into a folder named by
its batch id (overwriting it, so a batch replayed after a failure leaves the same files), and
keep offsets and state in a checkpoint folder on shared storage, so a restart resumes where the
last committed batch ended.
"""
