"""Structured Streaming jobs that keep study results current as source rows arrive.

Each job reads its sources as file streams and processes micro-batches with ``foreachBatch``:
the batch's raw rows are appended to "seen" tables, the result keys the batch touches are
recomputed from everything seen so far, and those keys are replaced in a versioned result
table. Late rows therefore revise earlier results, repeated rows never count twice, and the
stream checkpoint lets a restarted job continue with exactly the files it had not processed.
"""
