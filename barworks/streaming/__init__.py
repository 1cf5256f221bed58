"""Structured Streaming jobs over landed quote files and the bar topic.

Each micro-batch writes its contribution to a folder named by the batch id (overwritten when a
batch is replayed after a failure), and the current table is read as a reduction over those
folders. Together with the stream's checkpoint of processed files this gives exactly-once
results without rewriting the whole table on every batch.
"""
