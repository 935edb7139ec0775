"""Structured Streaming jobs for intraday table updates.

None of them uses a watermark: headers, lines and invoices reach the warehouse weeks apart, and
late data must not be dropped. Each stream resumes from its checkpoint on restart.
"""
