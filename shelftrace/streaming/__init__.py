"""Structured Streaming jobs that update tables incrementally as files land.

Points can arrive years late and must still be processed, so no job sets a watermark. Each job
stores its checkpoint inside its target folder and resumes from it on restart.
"""
