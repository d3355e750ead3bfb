"""The recurring flows as Structured Streaming queries.

Each query reads its table folder as a file stream with a declared schema,
checkpoints its progress in the cluster's shared folder and can be stopped
and restarted without loss or duplicates. Results are written by
``foreachBatch`` so that every committed micro-batch is recorded.
"""
