"""Business reports on the star schema.

Each takes a session and ``data_dir``. On the root of a lake it reads the stored Gold and Silver
tables; on a folder of raw extracts it derives what it needs.
"""
