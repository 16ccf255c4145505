"""Structured Streaming jobs that keep keyed tables current as data arrives.

Every job reads its source with ``readStream`` under a declared schema and applies
each micro-batch with ``foreachBatch``: the batch is merged with the previous snapshot
of each target table and the result is published as a new snapshot named by the batch
id. The streaming checkpoint records which input files each batch covered; after a
stop, the query resumes from the checkpoint, and a batch that is replayed is merged
again from the same predecessor snapshot into the same snapshot name, so it has no
double effect. Merges keep the ordering of every value next to it, so the final tables
do not depend on how the input was split into batches or on late arrivals.
"""
