"""Structured Streaming jobs. Each processes the available data and resumes when rerun with the same ``output_dir``.

No job sets a watermark, because rows can arrive arbitrarily late and none may be dropped.
"""
