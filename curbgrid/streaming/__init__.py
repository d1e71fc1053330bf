"""Structured Streaming jobs that incrementally update tables as trip files arrive.

Each job is a class backed by one directory. ``writer`` turns a stream into a ``DataStreamWriter``, which
you can start with any trigger or pass to ``run_available_now``; ``read`` returns the output table.
An interrupted job resumes from its checkpoint without losing or duplicating rows.

No job sets a watermark. Trips can arrive days late and timestamps can be off by decades, so a
watermark would drop valid rows.
"""
