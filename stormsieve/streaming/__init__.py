"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job takes streaming DataFrames and a directory, and returns its active query. The directory
holds the job's checkpoint and tables, so restarting with the same directory resumes the job.

No job sets a watermark, because rows may arrive weeks late and must still be processed.
"""
