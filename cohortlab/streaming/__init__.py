"""Structured Streaming jobs on the visit and stay feeds.

Records can arrive years late and must still be counted, so no job sets a watermark.
"""
