"""Structured Streaming jobs: continuous bank and crypto monitoring and request scoring.

Every job processes micro-batches with ``foreachBatch`` and writes each batch's
output as its own keyed folder, overwritten on replay, so a batch that is run
again after a failure leaves the same rows behind: together with the stream's
checkpoint this gives each output row exactly once.
"""
