"""Jobs that load and persist the lake's layers, and drills that verify they can be restarted.

Each entry point reads from ``data_dir`` or from live sources, and returns what it wrote. Output
goes under ``root``; where that is optional, omitting it creates a new lake in the shared directory.
"""
