"""Queries that profile the inputs and account for what each layer did with them.

Each takes a session and ``data_dir``: the root of a lake, or a folder of raw extracts.
"""
