"""Structured Streaming jobs.

Bars and articles can arrive years late and must still be processed, so no job sets a watermark.
Each job stores its checkpoint inside its target directory, since neither is valid without the other.
"""
