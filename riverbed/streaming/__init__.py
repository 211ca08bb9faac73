"""Structured Streaming: message decoding, stateful operators and exactly-once sinks.

Decoders are plain column transforms, so the same code serves a streaming
DataFrame and a batch replay of the landed history. Sinks are
``foreachBatch`` functions keyed by the micro-batch id, so a replayed batch
rewrites its own output instead of adding to it.
"""
