"""Streaming jobs that incrementally update tables from incoming postings, skills and archives.

A row is assigned to its file's month no matter how late it arrives, so no job sets a watermark.
Each job stores its checkpoint next to its output and resumes from it on restart.
"""
