"""Structured Streaming versions of the jobs.

Events can arrive months late and must still be processed, so none of these streams uses a
watermark. Each job stores its checkpoint in the warehouse and resumes from it on restart.
"""
