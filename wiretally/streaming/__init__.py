"""Structured Streaming jobs that read the packet topics and the landing folder.

`windows`, `hosts`, `joins` and `validation` define transformations that also work on batch data.
`jobs` connects them to topics and to the sinks in `outputs`; `runner` and `replay` run the jobs.
"""
