"""Structured Streaming versions of the incremental jobs.

Every stream reads a table folder with an explicit schema, keeps exactly-once
progress in a checkpoint folder, and writes its output so that a restart from
saved progress neither loses nor repeats anything.  Nothing is dropped by age:
late rows always count.
"""
