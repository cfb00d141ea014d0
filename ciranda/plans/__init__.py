"""Jobs that write data. Each takes a session, a source and an output directory, and returns its result.

The output directory is a store (see ``ciranda.sources.store``); if omitted, the job writes to a new
directory in the shared workspace. Every job is idempotent: it can be rerun, or restarted after an
interruption, without losing or duplicating rows.
"""
