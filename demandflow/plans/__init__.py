"""End-to-end jobs over a folder of raw tables.

Every public function here takes ``(spark, root)`` (plus keyword parameters
with the documented defaults) and returns a lazy DataFrame; functions named
``run_*`` also write their outputs to a folder given by the caller.
"""
