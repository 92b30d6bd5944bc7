"""The warehouse jobs as restartable Structured Streaming queries.

Each stream reads an input table folder as a file stream, keeps its progress
in a checkpoint, and writes every micro-batch with ``foreachBatch`` into a
folder named after the batch id.  A folder appears only when it is complete, and
a batch that is replayed after a failure leaves it as it is, so output is neither
lost nor repeated.  The final table is read from those folders.
"""
