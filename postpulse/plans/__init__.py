"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads the stored tables it needs by name, composes operators from
``postpulse.operators`` and returns a lazy DataFrame.  Jobs with side effects
(written files, archives, merged tables) put them under the session's shared
work folder and return the rows they wrote.
"""
