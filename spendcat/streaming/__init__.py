"""Structured Streaming jobs over landing folders of change and archive files.

Each job reads what has arrived since its last run and keeps its progress in
a checkpoint folder. Deliveries are told apart by their date, so they can
consist of many files, and one batch can hold several. A batch that is
repeated after a failure replaces its earlier output instead of adding to it.
"""
